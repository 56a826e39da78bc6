"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. The first four filter documents and preserve the input
schema; the last returns the sequence placement of each document chunk.

Every stage processes texts without truncation, accepts arbitrary columns besides ``doc_id``,
``text`` and ``lang``, allows null ids, and returns empty output for empty input. Duplicate rows are
treated identically, except that exact deduplication keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, exact_dedup, language_id, near_dedup
from tallyhouse.llm.queries import read_table, sequence_layout
from tallyhouse.sources.scratch import materialize_result, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no confidently identified language.

    The model is trained on documents with a ``lang`` label and applied to all documents.
    Out-of-distribution text, such as an unseen script or encoded data, is also dropped.
    """
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null and empty texts compare equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates.

    Texts are linked at 80% similarity of their 5-word shingles. Texts without words are kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. An empty or null text takes one token."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope():
        for _, stage in STAGES:
            with scratch_scope():
                docs = materialize_result(stage(spark, docs, sf_dir))
        return materialize_result(docs)
