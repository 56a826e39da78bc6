"""Detect benchmark contamination in a corpus with spaced seeds, using only DataFrame functions.

A document overlaps a benchmark item if at least 11 words in some 13-word window of the item match
the document position by position. Words are lowercased runs of letters, marks and digits.

A seed is the hash of the words at a mask's ``#`` positions, so a substitution at a ``-`` position
doesn't change it. For any two substitutions in a 13-word window, one of the two masks can be
aligned to avoid both, so there are no false negatives. Corpus and benchmark are joined on seed, and
each hit is verified by comparing the surrounding words. The corpus is scanned once and no text is
shuffled. If the benchmark is too large to broadcast, only seeds that pass its Bloom filter are
shuffled.

A common phrase, such as "which of the following", may appear in a third of all items, making its
seeds hot keys. Instead of comparing a hit on a hot seed with every such item, the few hundred
combinations of surrounding words that could form an overlap are hashed and looked up, which gives
the same result.
"""

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_repeat,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    get,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.frames import (
    join_lookup,
    join_lookup_prefiltered,
    broadcast_if_small,
    null_to_empty,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope

WINDOW = 13
MAX_SUBSTITUTIONS = 2
MASKS = ("####-##", "###-#--##")
MIN_ITEM_WORDS = 8

# A seed with more benchmark contexts than this is treated as a hot key.
MAX_CONTEXTS = 128

# A window containing a seed starts at most _LEAD words before it, so it fits in _CONTEXT words.
_SHORTEST_MASK = min(map(len, MASKS))
_LEAD = WINDOW - _SHORTEST_MASK
_CONTEXT = _LEAD + WINDOW
_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return verified overlaps as document id, ``item_ids``, ``first_word`` and ``last_word``.

    There is one row per contaminated id. The two zero-based word offsets span all its overlaps.
    ``benchmark`` has the columns ``item_id`` and ``text``. Items of 8 to 11 words must match
    exactly and in full; shorter or null items are too weak a signal and are ignored. An item with
    a null id still marks a document as contaminated, but is omitted from ``item_ids``.
    """
    with scratch_scope():
        words = docs.select(
            col(id_col).alias("id"), _hash_words(text_col).alias("words")
        )
        verified = _find_verified_hits(
            _extract_seeds(words), materialize(_build_benchmark_contexts(benchmark))
        )
        match_bits = nullif(col("agreed"), lit(0))
        offset = col("start") - _LEAD
        return materialize_result(
            verified.groupBy("id", "item_ids")
            .agg(
                F.min(offset + _highest_bit(match_bits.bitwiseAND(-match_bits))).alias(
                    "first_word"
                ),
                F.max(offset + _highest_bit(match_bits)).alias("last_word"),
            )
            .filter(col("first_word").isNotNull())
            .withColumn("item_id", explode_outer("item_ids"))
            .groupBy(col("id").alias(id_col))
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.min("first_word").alias("first_word"),
                F.max("last_word").alias("last_word"),
            )
        )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``contaminated``, ``n_items`` and overlap columns for each input row.

    The overlap columns come from :func:`find_benchmark_overlaps`. Texts are searched without
    truncation. Null and empty texts are clean, as is every document if the benchmark is empty. Rows
    with the same id, including null, are treated as one document and get the same result. Other
    columns are ignored, and empty input gives empty output.
    """
    overlaps = find_benchmark_overlaps(
        docs, benchmark, id_col, text_col
    ).withColumnRenamed(id_col, "hit")
    ids = docs.select(col(id_col).alias("id"))
    return ids.join(
        broadcast_if_small(overlaps), col("id").eqNullSafe(col("hit")), "left"
    ).select(
        col("id").alias(id_col),
        col("item_ids").isNotNull().alias("contaminated"),
        zeroifnull(array_size("item_ids")).alias("n_items"),
        coalesce("item_ids", array()).alias("item_ids"),
        "first_word",
        "last_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`build_contamination_report` would flag, preserving all columns."""
    contaminated_ids = find_benchmark_overlaps(
        docs, benchmark, id_col, text_col
    ).select(col(id_col).alias("hit"))
    join_condition = col("id").eqNullSafe(col("hit"))
    wrapped = wrap_rows(docs, id=col(id_col))
    return unwrap_rows(
        wrapped.join(broadcast_if_small(contaminated_ids), join_condition, "left_anti")
    )


def _hash_words(text_col: str) -> Column:
    words = array_remove(split(lower(null_to_empty(text_col)), _BETWEEN_WORDS), "")
    return transform(words, lambda word: xxhash64(word))


def _extract_seeds(texts: DataFrame) -> DataFrame:
    """Emit one row per position and mask with ``start``, ``seed`` and the ``context`` words."""
    null_word = lit(None).cast("long")
    padded = concat(
        array_repeat(null_word, _LEAD), "words", array_repeat(null_word, WINDOW)
    )
    last_start = greatest(array_size("words") - _SHORTEST_MASK, lit(0))
    passthrough_cols = [name for name in texts.columns if name != "words"]

    def hash_seed(mask: str) -> Column:
        words = (get("padded", col("start") + pos) for pos in _seed_positions(mask))
        return xxhash64(lit(MASKS.index(mask)), *words)

    return (
        texts.select(
            *passthrough_cols, padded.alias("padded"), last_start.alias("last_start")
        )
        .withColumn("start", explode(sequence(lit(0), "last_start")))
        .withColumn("seed", explode(array(*map(hash_seed, MASKS))))
        .withColumn("context", F.slice("padded", col("start") + 1, _CONTEXT))
        .select(*passthrough_cols, "start", "seed", "context")
    )


def _build_benchmark_contexts(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_ids`` for each ``seed``, ``item_context`` and match threshold ``needed``.

    Items that share a phrase share its contexts, so a hit on it is verified once for all of them.
    """
    items = (
        benchmark.select("item_id", _hash_words("text").alias("words"))
        .withColumn(
            "needed", least(array_size("words"), lit(WINDOW - MAX_SUBSTITUTIONS))
        )
        .filter(col("needed") >= MIN_ITEM_WORDS)
    )
    return (
        _extract_seeds(items)
        .groupBy("seed", col("context").alias("item_context"), "needed")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _find_verified_hits(seeds: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return ``id``, ``start``, ``item_ids`` and the overlap bitmask ``agreed`` (0 if none)."""
    hot_seeds = materialize(
        contexts.groupBy("seed")
        .count()
        .filter(col("count") > MAX_CONTEXTS)
        .select("seed")
    )
    regular_seeds = materialize(
        join_lookup(contexts, hot_seeds, "seed", "left_anti")
        .groupBy("seed")
        .agg(
            collect_list(struct("item_context", "needed", "item_ids")).alias("sources")
        )
    )
    if hot_seeds.isEmpty():
        return _verify_by_comparison(
            join_lookup_prefiltered(seeds, regular_seeds, "seed")
        )
    benchmark_seeds = materialize(regular_seeds.select("seed").union(hot_seeds))
    hits = materialize(
        join_lookup_prefiltered(seeds, benchmark_seeds, "seed", "left_semi")
    )
    hot_dfs = (
        join_lookup(df, hot_seeds, "seed", "left_semi") for df in (hits, contexts)
    )
    return _verify_by_comparison(join_lookup(hits, regular_seeds, "seed")).union(
        _verify_by_join(*hot_dfs)
    )


def _verify_by_comparison(hits: DataFrame) -> DataFrame:
    """Verify each hit against every benchmark context in its ``sources``."""
    # Zero the bitmask of failed hits instead of filtering them out: a filter would be pushed down
    # into the join, and the context would be sliced for every seed instead of for every hit.
    compared = hits.select("*", inline("sources")).withColumn(
        "agreed", _match_bitmask()
    )
    match_bits = _mask_to_matching_windows(col("agreed"), col("needed"))
    return compared.select("id", "start", "item_ids", match_bits.alias("agreed"))


def _verify_by_join(hits: DataFrame, contexts: DataFrame) -> DataFrame:
    """Verify hits by joining on every minimal combination of positions that forms an overlap."""

    def add_join_keys(df: DataFrame, context_col: str) -> DataFrame:
        return (
            df.withColumn("agreed", explode(lit(_minimal_overlap_masks())))
            .withColumn(
                "chosen", F.filter(context_col, lambda _, i: getbit("agreed", i) == 1)
            )
            .withColumn("key", xxhash64("agreed", "chosen"))
        )

    word_count = array_size(array_compact("chosen"))
    lookup = materialize(
        add_join_keys(contexts, "item_context")
        .filter((bit_count("agreed") == col("needed")) & (word_count == col("needed")))
        .withColumn("item_id", explode_outer("item_ids"))
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    probes = add_join_keys(hits, "context").select("id", "start", "agreed", "key")
    return join_lookup_prefiltered(probes, lookup, "key").select(
        "id", "start", "item_ids", "agreed"
    )


def _minimal_overlap_masks() -> list[int]:
    """Return a bitmask of context positions for each minimal overlap that includes the seed."""
    windows = combinations(range(WINDOW), WINDOW - MAX_SUBSTITUTIONS)
    short_item_spans = map(range, range(MIN_ITEM_WORDS, WINDOW - MAX_SUBSTITUTIONS))
    candidates = {
        sum(1 << (shift + pos) for pos in positions)
        for positions in (*windows, *short_item_spans)
        for shift in range(_LEAD + 1)
    }
    seed_bitmasks = [sum(1 << pos for pos in _seed_positions(mask)) for mask in MASKS]
    return sorted(
        bits
        for bits in candidates
        if any(bits & seed == seed for seed in seed_bitmasks)
    )


def _seed_positions(mask: str) -> list[int]:
    return [_LEAD + pos for pos, char in enumerate(mask) if char == "#"]


def _match_bitmask() -> Column:
    """Return a bitmask of the context positions where the document and item words match."""
    bits = (
        when(get("context", pos) == get("item_context", pos), 1 << pos).otherwise(0)
        for pos in range(_CONTEXT)
    )
    return reduce(add, bits)


def _mask_to_matching_windows(match_bits: Column, min_matches: Column) -> Column:
    """Keep the bits in windows with at least ``min_matches`` bits set; 0 if no window qualifies."""
    windows = (
        match_bits.bitwiseAND((2**WINDOW - 1) << shift) for shift in range(_LEAD + 1)
    )
    qualifying = (
        when(bit_count(bits) >= min_matches, bits).otherwise(0) for bits in windows
    )
    return reduce(lambda a, b: a.bitwiseOR(b), qualifying)


def _highest_bit(bits: Column) -> Column:
    return length(F.bin(bits)) - 1
