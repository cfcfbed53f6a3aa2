"""Command-line interface with one subcommand per corpus operator.

Each command reads the Parquet table at ``--input``. Results are written to ``--output``, which
must not already exist. Document and page outputs can be used as input to the next command.
"""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbwatch.llm import mixing, packing, token_counts
from ebbwatch.llm.fingerprints import Lexicon
from ebbwatch.llm.html_extraction import extract_text
from ebbwatch.llm.language_id import LanguageModel
from ebbwatch.llm.near_duplicates import drop_near_duplicates
from ebbwatch.llm.neighbours import NeighbourIndex
from ebbwatch.llm.sharding import MAX_SHARD_BYTES, write_shards
from ebbwatch.llm.tokenizing import DEFAULT_VOCABULARY, Vocabulary
from ebbwatch.llm.url_filter import RULE_SCHEMA, extract_host, filter_allowed_urls
from ebbwatch.runtime import build_session
from ebbwatch.sources.store import TableStore


def filter_urls(pages: DataFrame, args: Namespace) -> None:
    """Drop pages whose URL is blocked by a rule."""
    rules_df = pages.sparkSession.read.csv(
        args.rules, RULE_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
    filter_allowed_urls(pages, rules_df).write.parquet(args.output)


def extract_html(pages: DataFrame, args: Namespace) -> None:
    """Extract each page's main text into a document, using the URL host as its source."""
    docs = extract_text(pages).select(
        col("page_id").alias("doc_id"),
        "text",
        extract_host("url").alias("source"),
        "url",
    )
    docs.write.parquet(args.output)


def fit_languages(docs: DataFrame, args: Namespace) -> None:
    """Fit and save a language identification model using documents with a lang label."""
    LanguageModel.fit(docs).save(TableStore(docs.sparkSession, args.models))


def filter_languages(docs: DataFrame, args: Namespace) -> None:
    """Keep documents that the saved model classifies as one of the requested languages."""
    model = LanguageModel.load(TableStore(docs.sparkSession, args.models))
    if unknown := set(args.languages or ()).difference(model.languages):
        raise ValueError(f"the model has not learned {', '.join(sorted(unknown))}")
    model.keep_identified(docs, args.min_score, args.languages).write.parquet(
        args.output
    )


def dedup(docs: DataFrame, args: Namespace) -> None:
    """Remove exact and near duplicates, keeping one document per cluster."""
    drop_near_duplicates(docs).write.parquet(args.output)


def fit_lexicon(docs: DataFrame, args: Namespace) -> None:
    """Fit and save the lexicon of terms used for fingerprinting."""
    Lexicon.fit(docs).save(TableStore(docs.sparkSession, args.models))


def fingerprint(docs: DataFrame, args: Namespace) -> None:
    """Compute each document's signatures using the saved lexicon."""
    lexicon = Lexicon.load(TableStore(docs.sparkSession, args.models))
    lexicon.fingerprints(docs).write.parquet(args.output)


def neighbours(vectors: DataFrame, args: Namespace) -> None:
    """Find the top-k input vectors by inner product for each query."""
    queries_df = vectors.sparkSession.read.parquet(args.queries)
    NeighbourIndex.build(vectors).search(queries_df, args.k).write.parquet(args.output)


def mix(docs: DataFrame, args: Namespace) -> None:
    """Upsample and downsample documents so each source's share of words follows its weight."""
    weighting = mixing.named_weights(dict(args.weights), args.other_weight)
    mixture = mixing.Mixture(weighting, args.volume, args.max_repeats)
    mixing.mix(docs, mixture).write.parquet(args.output)


def count_tokens(docs: DataFrame, args: Namespace) -> None:
    """Count each document's tokens, tokenizing only texts that are not already cached."""
    cache = token_counts.CountCache(docs.sparkSession, args.cache)
    counts_df = token_counts.count_tokens(docs, Vocabulary.load(args.vocabulary), cache)
    counts_df.write.parquet(args.output)


def pack(docs: DataFrame, args: Namespace) -> None:
    """Tokenize documents and pack them into training sequences."""
    chunks_df = packing.tokenize_and_chunk(
        docs, Vocabulary.load(args.vocabulary), args.tokens
    )
    packing.assemble_sequences(
        packing.pack_chunks(chunks_df, args.tokens)
    ).write.parquet(args.output)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write documents as one file per shard, limiting the text bytes in each shard."""
    write_shards(docs, args.output, args.max_bytes)


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument into a (source, weight) tuple."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_COMMANDS = {
    filter_urls: ["--output", "--rules"],
    extract_html: ["--output"],
    fit_languages: ["--models"],
    filter_languages: ["--output", "--models", "--languages", "--min-score"],
    dedup: ["--output"],
    fit_lexicon: ["--models"],
    fingerprint: ["--output", "--models"],
    neighbours: ["--output", "--queries", "-k"],
    mix: ["--output", "--weights", "--other-weight", "--volume", "--max-repeats"],
    count_tokens: ["--output", "--cache", "--vocabulary"],
    pack: ["--output", "--tokens", "--vocabulary"],
    shard: ["--output", "--max-bytes"],
}

_OPTIONS = {
    "--input": dict(required=True, help="a Parquet table"),
    "--output": dict(required=True, help="a folder that does not exist yet"),
    "--rules": dict(required=True, help="a CSV file with the header verdict,host,path"),
    "--models": dict(
        required=True, help="the folder of the language model and the lexicon"
    ),
    "--languages": dict(
        nargs="+", help="those to keep; by default all that were learned"
    ),
    "--min-score": dict(
        type=float, default=0.5, help="the least score of a kept language"
    ),
    "--queries": dict(required=True, help="a Parquet table of vec_id and embedding"),
    "-k": dict(type=int, default=20, help="the neighbours per query"),
    "--weights": dict(
        nargs="+", type=source_weight, required=True, metavar="SOURCE=WEIGHT"
    ),
    "--other-weight": dict(
        type=float, default=0.0, help="the weight of each source not named"
    ),
    "--volume": dict(
        type=float, default=1.0, help="the mix's words, as a multiple of the input's"
    ),
    "--max-repeats": dict(
        type=int, default=2, help="how often a document may be taken"
    ),
    "--cache": dict(required=True, help="the folder in which runs share their counts"),
    "--vocabulary": dict(default=DEFAULT_VOCABULARY, help="a file in $TOKENIZER_DIR"),
    "--tokens": dict(
        type=int, default=packing.MAX_SEQUENCE_LENGTH, help="the most in a sequence"
    ),
    "--max-bytes": dict(
        type=int, default=MAX_SHARD_BYTES, help="the most text in a shard"
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="ebbwatch.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        name = func.__name__.replace("_", "-")
        summary = func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=func)
        for option in ["--input", *options]:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(build_session("ebbwatch.llm").read.parquet(args.input), args)
