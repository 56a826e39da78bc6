"""Skew-aware exact deduplication that avoids shuffling large duplicate groups.

A Misra-Gries summary finds candidate heavy hitters among the SHA-256 digests, and an exact count
verifies them. The id to keep for each of these few groups is broadcast, so their duplicates are
resolved map-side. Every other group is provably small and uses a regular shuffle on the digest.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lower,
    sha2,
    unhex,
    zeroifnull,
)

from tallyhouse.llm.frames import null_to_empty, unwrap_rows, wrap_rows
from tallyhouse.llm.tasks import map_batches
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope

DEFAULT_NUM_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Texts of any length match only if identical, with null treated as empty. Each duplicate group
    keeps the row with the largest id, and null ids rank lowest. Repeated rows each count towards
    ``group_size`` and get the same result. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    digests = materialize(_compute_digests(docs, id_col, text_col))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    hot_df = digests.join(heavy_hitters, "digest")
    cold_df = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return hot_df.unionByName(cold_df).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns regardless of name.

    Exactly one row is kept per text, even if the row with the largest id is itself duplicated.
    """
    with scratch_scope():
        digests = materialize(_compute_digests(docs, id_col, text_col))
        heavy_hitters = materialize_result(find_heavy_hitters(digests, counters))
    is_candidate = col("group_size").isNull() | col("id").eqNullSafe(col("keep_id"))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy(desc("id")))
    return unwrap_rows(
        wrap_rows(docs, id=col(id_col), digest=_text_digest(text_col))
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(is_candidate)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the ``digest``, ``keep_id`` and exact ``group_size`` of each frequent duplicate group.

    A heavy hitter covers more than ``1 / (counters + 1)`` of the rows. Summaries are merged by
    summing weights (Agarwal et al., "Mergeable Summaries", 2012). A heavy hitter by row count is
    also one by weight, so the weight filter has no false negatives and yields at most ``counters``
    candidates.
    """
    summarize = partial(_summarize_partition, counters=counters)
    with scratch_scope():
        summaries = materialize(
            map_batches(
                digests.select("digest"), summarize, "digest binary, weight long"
            )
        )
        (total_weight,) = summaries.agg(zeroifnull(F.sum("weight"))).first()
        merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
        candidates = merged.filter(col("weight") > total_weight // (counters + 1))
        return materialize_result(
            digests.join(broadcast(candidates), "digest", "left_semi")
            .groupBy("digest")
            .agg(F.max("id").alias("keep_id"), count("*").alias("group_size"))
            .filter(col("group_size") > max(1, digests.count() // (counters + 1)))
        )


def misra_gries(
    chunks: Iterable[pa.Array], counters: int
) -> tuple[pa.Array, np.ndarray]:
    """Summarize a stream of ``n`` binary values as at most ``counters`` values and their weights.

    A weight (0 for an absent value) underestimates the count by at most ``n / (counters + 1)``.
    """
    values = pa.array([], pa.binary())
    weights = np.zeros(0, np.int64)
    for chunk in chunks:
        encoded = pc.dictionary_encode(pa.concat_arrays([values, chunk]))
        merged = np.bincount(
            encoded.indices[len(values) :], minlength=len(encoded.dictionary)
        )
        merged[: len(values)] += weights
        if len(merged) > counters:
            merged -= np.partition(merged, -counters - 1)[-counters - 1]
        values = encoded.dictionary.filter(merged > 0)
        weights = merged[merged > 0]
    return values, weights


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[dict]:
    digests, weights = misra_gries((batch["digest"] for batch in batches), counters)
    yield {"digest": digests, "weight": weights}


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(col(id_col).alias("id"), _text_digest(text_col).alias("digest"))


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(null_to_empty(text_col), 256))
