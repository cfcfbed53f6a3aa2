"""End-to-end tests for the corpus CLI, chaining the output of one command into the next."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ebbwatch.llm.cli import main
from ebbwatch.llm.packing import EOD_TOKEN_ID
from ebbwatch.llm.tokenizing import TOKEN_ID_DTYPE
from ebbwatch.runtime import create_literal_df
from tests.llm.support import create_documents_df, generate_text
from tests.llm.test_language_id import LABELLED_DOCUMENTS
from tests.support import collect_sorted_rows

# Synthetic data: two valid pages, a duplicate, a page in another language and a blocked page.
ARTICLES = {
    "http://one.example/a": "mama nana lala",
    "http://two.example/b": "nana nana mama",
    "http://two.example/copy": "Mama  nana lala",
    "http://one.example/foreign": "zizi kiki tizzi",
    "http://spam.example/c": "lala lala lala",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_commands_convert_pages_to_packed_sequences(
    spark, tmp_path, run, read, library_ids
):
    pages = [
        (page_id, url, f"<nav>Home</nav><article><p>{text}</p></article>")
        for page_id, (url, text) in enumerate(ARTICLES.items())
    ]
    schema = "page_id long, url string, html string"
    create_literal_df(spark, pages, schema).write.parquet(str(tmp_path / "pages"))
    create_documents_df(spark, LABELLED_DOCUMENTS).write.parquet(
        str(tmp_path / "labelled")
    )
    (tmp_path / "rules.csv").write_text("verdict,host,path\nblock,spam.example,\n")

    run("filter-urls --input @pages --rules @rules.csv --output @allowed")
    run("extract-html --input @allowed --output @docs")
    run("fit-languages --input @labelled --models @models")
    with pytest.raises(ValueError, match="not learned xx"):
        run(
            "filter-languages --input @docs --models @models --languages xx --output @known"
        )
    run(
        "filter-languages --input @docs --models @models --languages aa --output @known"
    )
    run("dedup --input @known --output @unique")
    run(
        "mix --input @unique --weights one.example=2 --other-weight 1 --volume 1.5 --output @mix"
    )
    assert collect_sorted_rows(read("mix"), "doc_id") == [(0,), (0,), (1,)]

    run("pack --input @mix --tokens 64 --output @sequences")
    (sequence,) = read("sequences").collect()
    texts = [list(ARTICLES.values())[span.doc_id] for span in sequence.spans]
    expected = [token for text in texts for token in [*library_ids(text), EOD_TOKEN_ID]]
    assert Counter(span.doc_id for span in sequence.spans) == {0: 2, 1: 1}
    assert np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist() == expected


def test_fingerprint_count_tokens_and_shard_commands(
    spark, tmp_path, run, read, library_ids
):
    rows = [(n, generate_text(n)) for n in range(30)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "docs"))

    run("fit-lexicon --input @docs --models @models")
    run("fingerprint --input @docs --models @models --output @prints")
    assert read("prints").select("signatures").distinct().count() == len(rows)
    run("count-tokens --input @docs --cache @cache --output @counts")
    expected_counts = [(doc_id, len(library_ids(text))) for doc_id, text in rows]
    assert collect_sorted_rows(read("counts"), "doc_id", "n_tokens") == expected_counts
    run("shard --input @docs --max-bytes 4000 --output @shards")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprint --input @docs --models @models --output @shards")
    assert collect_sorted_rows(read("shards"), "doc_id", "text") == rows


def test_neighbours_command_accepts_separate_query_vectors(spark, tmp_path, run, read):
    schema = "vec_id long, embedding array<float>"
    tables = {
        "vectors": [(1, [1.0, 0.0]), (2, [0.0, 1.0])],
        "queries": [(9, [1.0, 2.0])],
    }
    for name, rows in tables.items():
        create_literal_df(spark, rows, schema).write.parquet(str(tmp_path / name))
    run("neighbours --input @vectors --queries @queries -k 1 --output @nearest")
    assert collect_sorted_rows(read("nearest")) == [(9, 1, 2, 2.0)]
