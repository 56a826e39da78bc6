"""Near-duplicate detection with MinHash LSH, without enumerating the pairs in a bucket.

1. Compute a signature and one bucket per band for each text. Identical shingle sets are
   deduplicated to one representative.
2. Partition documents that share a bucket into blocks of bounded size, co-locating neighbours.
3. Verify candidates within each block, by signature and then on the full sets, emitting only a
   spanning forest. Large-star/small-star merges these forests into connected components.
4. A bucket that still spans several blocks and components is unresolved, and the members outside
   its largest component are outliers (``is_stray``). If these span many blocks, prune all members
   that provably have no further match (``overlap_bound``), then repartition and verify the rest.
5. Resolve the remaining buckets exactly, one pair of blocks at a time, by comparing outliers with
   all other members.

Bucket size is therefore never capped. A huge group of near-duplicates, or of different pages that
share a template, takes linear time. Only the last step is quadratic, and it is spread over many
tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    join_lookup,
    broadcast_if_small,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.overlap_bound import linkable_members
from tallyhouse.llm.tasks import map_groups, map_texts
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope

# Approximate block capacity in short documents. Every _SHINGLES_PER_DOC shingles count as one more.
BLOCK_DOCS = 1024
_SHINGLES_PER_DOC = 1024

# If no bucket has outliers in more blocks than this, comparing block pairs directly is cheaper than
# pruning members first. The result is the same either way.
MAX_STRAY_BLOCKS = 16


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    A component is identified by its smallest id, and that document is kept. Texts are never
    truncated. A null text or one without words has no shingles and no matches. A row with a null
    id is excluded from matching and kept. Duplicate rows count as one document and get the same
    result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    with scratch_scope():
        sketches = _compute_sketches(texts, minhash)
        members = _get_bucket_members(
            sketches.filter(col("id") == col("representative"))
        )
        blocks = _assign_blocks(members, block_docs)
        candidates = _compute_shingle_sets(
            texts.join(broadcast_if_small(blocks), "id"), minhash
        )
        components = connected_components(
            _find_edges_within_blocks(candidates, minhash)
        )
        if (
            unresolved := _get_unresolved_members(members, blocks, components)
        ) is not None:
            sets = candidates.select("id", "shingles", "signature")
            components = _resolve_remaining_buckets(
                unresolved, sets, components, minhash, block_docs
            )

        component_lookup = components.withColumnRenamed("id", "representative")
        component = coalesce("component", "representative")
        return materialize_result(
            join_lookup(sketches, component_lookup, "representative", "left").select(
                col("id").alias(id_col),
                "n_shingles",
                component.alias("component_id"),
                col("id").eqNullSafe(component).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose id is kept by :func:`find_near_duplicates`, with all their columns."""
    with scratch_scope():
        dedup_results = find_near_duplicates(docs, minhash, id_col, text_col)
        keep_flags = dedup_results.groupBy(col(id_col).alias("id")).agg(
            F.max("kept").alias("kept")
        )
        duplicate_ids = materialize_result(keep_flags.filter(~col("kept")).select("id"))
    rows = wrap_rows(docs, id=col(id_col).cast("long"))
    return unwrap_rows(join_lookup(rows, duplicate_ids, "id", "left_anti"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's ``n_shingles``, ``buckets`` and the smallest id with the same shingles."""

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        sets = minhash.shingle_sets(chunk["text"])
        return {
            "id": chunk["id"],
            "n_shingles": [len(values) for values in sets],
            "digest": [
                xxh3_128_digest(values) if len(values) else None for values in sets
            ],
            "buckets": list(minhash.buckets(minhash.signatures(sets))),
        }

    schema = "id long, n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(map_texts(texts, sketch_chunk, schema))
    duplicate_digests = materialize(
        sketches.groupBy("digest")
        .agg(F.min("id").alias("first"), count("digest").alias("copies"))
        .filter(col("copies") > 1)
    )
    representative = when(col("id").isNotNull(), coalesce("first", "id"))
    return join_lookup(sketches, duplicate_digests, "digest", "left").withColumn(
        "representative", representative
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest id as ``leader``."""
    entries = sketches.filter(col("n_shingles") > 0).select(
        "id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("id").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    return materialize(join_lookup(entries, shared_buckets, "bucket"))


def _assign_blocks(members: DataFrame, block_docs: int) -> DataFrame:
    """Assign each member ``id`` a ``block`` and a ``second_block``, which are usually the same.

    The blocking key (``home``) is the smallest id within two bucket hops, so near-duplicates usually
    share one. Skewed keys are salted into randomly overlapping blocks, which keeps them connected.
    """
    keyed_members = members.withColumn(
        "home", F.min("leader").over(Window.partitionBy("id"))
    )
    key_by_bucket = materialize(
        keyed_members.groupBy("bucket").agg(F.min("home").alias("home"))
    )
    block_fraction = (1 + F.max("n_shingles") / _SHINGLES_PER_DOC) / block_docs
    blocking_keys = materialize(
        join_lookup(members, key_by_bucket, "bucket")
        .groupBy("id")
        .agg(
            F.min("home").alias("home"), least(block_fraction, lit(1 / 4)).alias("room")
        )
    )
    skewed_keys = materialize(
        blocking_keys.groupBy("home")
        .agg(ceil(F.sum("room")).alias("salts"))
        .filter(col("salts") > 1)
    )

    def compute_block_id(seed: int) -> Column:
        return xxhash64("home", pmod(xxhash64("id", lit(seed)), "salts"))

    salted = join_lookup(blocking_keys, skewed_keys, "home", "left")
    return materialize(
        salted.select(
            "id",
            compute_block_id(1).alias("block"),
            compute_block_id(2).alias("second_block"),
        )
    )


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute shingles and signatures, which are stored only for documents with a candidate match."""

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        sets = minhash.shingle_sets(chunk["text"])
        return {
            **{name: chunk[name] for name in ("id", "block", "second_block")},
            "shingles": [values.tobytes() for values in sets],
            "signature": [
                signature.tobytes() for signature in minhash.signatures(sets)
            ],
        }

    schema = "id long, block long, second_block long, shingles binary, signature binary"
    return materialize(map_texts(texts, shingle_chunk, schema))


def _find_edges_within_blocks(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    return _find_edges(
        _explode_by_block(candidates).withColumn("component", col("id")), minhash
    )


def _explode_by_block(rows: DataFrame) -> DataFrame:
    """Emit each row once per block (``tile``), with its id as ``side`` so all pairs are eligible."""
    tile = explode(array_distinct(array("block", "second_block")))
    exploded = rows.withColumn("tile", tile).withColumn("side", col("id"))
    return exploded.drop("block", "second_block")


def _get_unresolved_members(
    members: DataFrame, blocks: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Return unresolved buckets' members with the bucket ``size``, or ``None`` if there are none."""
    entries = members.select("bucket", "id", "n_shingles", "leader")
    assigned = _with_component(
        entries.join(broadcast_if_small(blocks), "id"), components
    )
    unresolved_buckets = materialize(
        assigned.groupBy("bucket", "component")
        .agg(
            count("*").alias("n"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("size"),
            F.max(struct("n", "component"))["component"].alias("main"),
            ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        )
        .filter("is_open")
    )
    if unresolved_buckets.isEmpty():
        return None
    is_outlier = (col("component") != col("main")).alias("is_stray")
    unresolved = join_lookup(assigned, unresolved_buckets, "bucket")
    return materialize(unresolved.select(*entries.columns, "size", "block", is_outlier))


def _resolve_remaining_buckets(
    members: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    block_docs: int,
) -> DataFrame:
    """Return ``components`` updated by comparing documents that share a bucket but not a block."""

    def merge_matches(tile_assignments: DataFrame, current: DataFrame) -> DataFrame:
        tile_members = _with_component(sets, current).join(tile_assignments, "id")
        edges = materialize(_find_edges(tile_members, minhash))
        return (
            current if edges.isEmpty() else connected_components(edges.union(current))
        )

    outlier_block_counts = (
        members.filter("is_stray")
        .groupBy("bucket")
        .agg(count_distinct("block").alias("n"))
    )
    if outlier_block_counts.filter(col("n") > MAX_STRAY_BLOCKS).isEmpty():
        return merge_matches(_visits(members), components)

    # Salting a skewed key scatters its near-duplicates across blocks. Merge them via their small
    # buckets first, or their overlap with each other would let them all pass the overlap bound.
    small_bucket_members = members.filter(col("size") <= block_docs)
    components = merge_matches(
        _explode_by_block(_assign_blocks(small_bucket_members, block_docs)), components
    )
    candidates = linkable_members(
        _with_component(members, components), sets, minhash.percent
    )
    if candidates.isEmpty():
        return components

    blocks = _assign_blocks(candidates, block_docs)
    components = merge_matches(
        _explode_by_block_with_hubs(candidates, blocks), components
    )
    unresolved = _get_unresolved_members(candidates, blocks, components)
    return (
        components
        if unresolved is None
        else merge_matches(_visits(unresolved), components)
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(components), "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _explode_by_block_with_hubs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Like :func:`_explode_by_block`, but add each member's largest bucket's hub to its blocks."""
    hubs = members.groupBy("id").agg(F.max(struct("size", "hub"))["hub"].alias("hub"))
    hub_blocks = hubs.join(blocks, "id").select("hub", "block", "second_block")
    return _explode_by_block(blocks.union(hub_blocks)).distinct()


def _visits(unresolved: DataFrame) -> DataFrame:
    """Assign each unresolved ``id`` to the block pairs (``tile``) in which it must be compared."""
    bucket_blocks = materialize(
        unresolved.groupBy("bucket", col("block").alias("other")).agg(
            F.max("is_stray").alias("has_stray")
        )
    )
    bucket_blocks = broadcast_if_small(bucket_blocks)
    outliers = unresolved.filter("is_stray").join(bucket_blocks, "bucket")
    main_members = unresolved.filter(~col("is_stray")).join(
        bucket_blocks.filter("has_stray"), "bucket"
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    tile_assignments = outliers.union(main_members).filter(col("block") != col("other"))
    return tile_assignments.select(
        "id", tile.alias("tile"), col("block").alias("side")
    ).distinct()


def _find_edges(rows: DataFrame, minhash: MinHash) -> DataFrame:
    projected = rows.select("tile", "component", "side", "shingles", "signature")
    return map_groups(
        projected,
        ["tile"],
        partial(_find_tile_edges, minhash=minhash),
        "a long, b long",
    )


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> dict:
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint32)
    old_components = tile["component"].to_numpy()
    sides = tile["side"].to_numpy()
    new_components = minhash.merge_components(
        sets, signatures.reshape(len(sets), -1), old_components, sides
    )
    merged = {
        old: new
        for old, new in zip(old_components, new_components, strict=True)
        if old != new
    }
    return {"a": list(merged), "b": list(merged.values())}
