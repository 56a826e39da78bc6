"""Deterministic random sampling, independent of row order, partitioning and task retries.

Each row's sample key is a seeded hash of its id columns, and the rows with the lowest keys are
selected. For an exact-size sample, the cutoff key is found from histograms of hash prefixes,
without sorting the table. Sampling is then a simple row-level filter.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.operators.keys import count_rare_copies, repeat_rows
from tallyhouse.sources.scratch import materialize

TICKET_BITS = 64
BITS_PER_PASS = 10
MAX_SORTED_TICKETS = 10_000
SHORTLIST_DEVIATIONS = 6


def ticket(id_cols: Sequence[str], seed: int | str) -> Column:
    """Return a uniform 64-bit sample key. Null flags are hashed too, as xxhash64 skips nulls."""
    return xxhash64(lit(str(seed)), *id_cols, *(isnull(name) for name in id_cols))


def bernoulli_sample_mask(
    id_cols: Sequence[str], probability: float, seed: int
) -> Column:
    """Return a mask that selects each id independently with the given probability."""
    uniform = shiftrightunsigned(ticket(id_cols, f"chance {seed}"), 11) / 2.0**53
    return uniform < probability


def exact_sample_mask(
    rows: DataFrame, id_cols: Sequence[str], fraction: float, seed: int
) -> Column:
    """Return a mask that selects exactly ``fraction`` of the rows, rounded half to even.

    See :func:`draw_strata` for input requirements.
    """
    return _quota_sample_mask(
        rows, id_cols, lambda size: round(to_exact_fraction(fraction) * size), seed
    )


def to_exact_fraction(fraction: float) -> Fraction:
    """Convert ``fraction`` via its decimal string to avoid binary floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {fraction}")
    return Fraction(str(fraction))


def draw_strata(
    rows: DataFrame,
    id_cols: Sequence[str],
    condition: Column,
    quota_func: Callable[[Counter], Mapping[bool, int]],
    seed: int | str,
) -> Column:
    """Return an exact-size stratified sample mask for the two strata defined by ``condition``.

    ``quota_func`` maps stratum sizes to sample sizes. ``id_cols`` must form a unique key.
    ``rows`` is scanned several times, so pass a materialized table.
    """
    sample_key = ticket(id_cols, seed)
    tiebreaker = ticket(id_cols, f"tie {seed}")
    sample_keys = rows.select(
        condition.alias("stratum"), sample_key.alias("number"), tiebreaker.alias("tie")
    )
    histograms = _count_by_prefix(sample_keys, BITS_PER_PASS)
    stratum_sizes = Counter(
        {stratum: counts.total() for stratum, counts in histograms.items()}
    )
    mask = lit(False)
    for stratum, quota in quota_func(stratum_sizes).items():
        if quota > 0:
            stratum_keys = sample_keys.filter(col("stratum") == stratum)
            cutoff = _find_nth_sample_key(
                stratum_keys, quota, histograms[stratum], BITS_PER_PASS
            )
            within_cutoff = (sample_key < cutoff.number) | (
                (sample_key == cutoff.number) & (tiebreaker <= cutoff.tie)
            )
            mask |= (condition if stratum else ~condition) & within_cutoff
    return mask


def exact_sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample exactly ``fraction`` of any table without replacement.

    No unique key is required: duplicates are numbered so that each is sampled separately. Only
    candidates with sample keys low enough to plausibly be selected are materialized and sampled.
    If there are too few candidates, sampling falls back to all rows, with the same result.
    """
    row_count = rows.count()
    quota = round(to_exact_fraction(fraction) * row_count)
    # Cast floating-point columns to strings so that grouping doesn't normalize -0.0 to 0.0.
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    stringified = rows.withColumns(
        {name: col(name).cast("string") for name in float_cols}
    )
    numbered = repeat_rows(count_rare_copies(stringified), col("copies"))
    id_cols = [*rows.columns, "copy_no"]
    expected_rank = (ticket(id_cols, seed) / 2.0**TICKET_BITS + 0.5) * row_count
    margin = SHORTLIST_DEVIATIONS * (math.sqrt(quota) + 1)
    candidates = materialize(numbered.filter(expected_rank <= quota + margin))
    if candidates.count() < quota:
        candidates = materialize(numbered)
    sampled = candidates.filter(
        _quota_sample_mask(candidates, id_cols, lambda _: quota, seed)
    )
    return sampled.select(
        *(col(column.name).cast(column.dataType) for column in rows.schema)
    )


def _quota_sample_mask(
    rows: DataFrame, id_cols: Sequence[str], quota_func: Callable, seed: int
) -> Column:
    return draw_strata(
        rows, id_cols, lit(True), lambda sizes: {True: quota_func(sizes[True])}, seed
    )


def _hash_prefix(prefix_bits: int) -> Column:
    return shiftright("number", max(TICKET_BITS - prefix_bits, 0))


def _count_by_prefix(sample_keys: DataFrame, prefix_bits: int) -> dict[bool, Counter]:
    """Collect a histogram of hash prefixes for each stratum.

    Each has at most 1,024 buckets, since prefixes differ only in the bits added by this pass.
    """
    histograms = {}
    for stratum, prefix, count in (
        sample_keys.groupBy("stratum", _hash_prefix(prefix_bits)).count().collect()
    ):
        histograms.setdefault(stratum, Counter())[prefix] = count
    return histograms


def _find_nth_sample_key(
    sample_keys: DataFrame, rank: int, histogram: Counter, prefix_bits: int
) -> Row:
    for prefix, count in sorted(histogram.items()):
        if rank <= count:
            break
        rank -= count
    candidates = sample_keys.filter(_hash_prefix(prefix_bits) == prefix)
    if count <= MAX_SORTED_TICKETS:
        return candidates.orderBy("number", "tie").offset(rank - 1).first()
    if prefix_bits >= TICKET_BITS:
        raise ValueError("the identity columns of a draw must be unique together")
    (refined_histogram,) = _count_by_prefix(
        candidates, prefix_bits + BITS_PER_PASS
    ).values()
    return _find_nth_sample_key(
        candidates, rank, refined_histogram, prefix_bits + BITS_PER_PASS
    )
