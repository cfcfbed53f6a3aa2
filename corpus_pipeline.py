"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All stages but
the last preserve the input schema, including extra columns. Empty input produces empty output;
see the operators in :mod:`ebbwatch.llm` for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm.language_id import LanguageModel
from ebbwatch.llm.mixing import mix
from ebbwatch.llm.near_duplicates import drop_near_duplicates
from ebbwatch.llm.queries import TRAINING_MIXTURE, build_packing_manifest, read_table
from ebbwatch.llm.scratch import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents it cannot identify.

    A document is dropped if its text is null, has no letters, or its top language score is
    below 0.5. Unlabelled documents are classified by their text like any other.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so each source, including null, approaches its target."""
    return mix(docs, TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens, treating repeats as separate documents and null text as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
