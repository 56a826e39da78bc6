"""An incremental run weighs versions only for the transactions that have any."""

from tallyhouse.operators.joins import split_merge_candidates
from tests.plans import record_writes
from tests.support import collect_sorted_rows


def test_split_merge_candidates_separates_unaffected_rows(spark, no_broadcast):
    split_dfs = split_merge_candidates(
        spark.range(5_000), spark.range(0, 10_000, 20), "id"
    )
    candidates, unaffected = (collect_sorted_rows(df) for df in split_dfs)
    assert sorted(candidates + unaffected) == [(n,) for n in range(5_000)]
    assert all(n % 20 for (n,) in unaffected) and len(candidates) < 600
