"""Prune bucket members that cannot match, without pairwise comparisons.

Pages with the same template but different text share buckets without being near-duplicates. Only
shingles that also occur in another component can contribute to a new match. Counting these gives
an upper bound on each document's similarity to all other members of its buckets, in linear time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from tallyhouse.llm.frames import join_lookup, broadcast_if_small
from tallyhouse.llm.tasks import map_batches, iter_text_chunks
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope


@scratch_scope()
def linkable_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``members`` that may be ``percent`` similar to a bucket member in another component.

    ``members`` has ``bucket``, ``id``, ``n_shingles`` and ``component``; ``sets`` has the packed
    ``shingles`` of each ``id``. Both documents of every such pair are retained. The added ``hub``
    column is the bucket member with the fewest shingles exclusive to its component, which is the
    most likely match for the others.
    """
    doc_components = materialize(members.select("id", "component").distinct())
    overlaps = _count_cross_component_overlaps(
        sets.join(broadcast_if_small(doc_components), "id")
    )
    size = col("n_shingles")
    overlap = col("overlap")
    candidates = materialize(
        members.join(broadcast_if_small(overlaps), "id").filter(
            100 * overlap >= percent * size
        )
    )
    bucket_stats = materialize(
        candidates.groupBy("bucket").agg(
            F.min(size).alias("least_size"),
            F.min(size - overlap).alias("least_own"),
            F.min(struct(size - overlap, "id"))["id"].alias("hub"),
        )
    )
    # Any match grows the union by at least its exclusive shingles, or by its size minus the overlap.
    min_union_size = size + greatest("least_own", col("least_size") - overlap)
    filtered = join_lookup(candidates, bucket_stats, "bucket").filter(
        100 * overlap >= percent * min_union_size
    )
    return materialize_result(filtered.select(*members.columns, "hub"))


def _count_cross_component_overlaps(sets: DataFrame) -> DataFrame:
    """Count each ``id``'s shingles that occur in another component as ``overlap``, omitting zeros."""
    packed = sets.select("id", "component", "shingles")
    shingles = map_batches(
        packed, _unpack_shingles, "id long, component long, shingle long"
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("is_foreign"))
        .filter("is_foreign")
        .select("shingle")
    )
    matched = join_lookup(shingles, shared_shingles, "shingle", "left_semi")
    return materialize(matched.groupBy("id").agg(count("*").alias("overlap")))


def _unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches, column="shingles"):
        sizes = pc.binary_length(chunk["shingles"]).to_numpy() // np.int64().itemsize
        yield {
            **{
                name: np.repeat(chunk[name].to_numpy(), sizes)
                for name in ("id", "component")
            },
            "shingle": np.frombuffer(b"".join(chunk["shingles"].to_pylist()), np.int64),
        }
