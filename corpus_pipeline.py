"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input schema,
including any extra columns, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from fallow.llm.exact_dedup import drop_exact_duplicates
from fallow.llm.frames import store
from fallow.llm.jaccard import drop_near_duplicates
from fallow.llm.language import filter_by_language_score
from fallow.llm.reports import (
    train_corpus_language_model,
    plan_sequences,
    read_table,
    configure_arrow_batch_size,
)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier and drop texts that are null, have no letters, or likely match no labelled language.

    Filtering depends only on the full text: null labels and ids are allowed, and duplicate rows get the same result.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language_score(docs, train_corpus_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty, null ids sort last, and identical rows count as duplicates.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Texts that are null or have no words are always kept; other identical rows count as duplicates. Null ids sort last.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's tokens into chunks and assign each chunk a position in a sequence.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    configure_arrow_batch_size(spark)
    return plan_sequences(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
