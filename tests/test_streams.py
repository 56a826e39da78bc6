"""Test that batch boundaries, arrival order, crashes and compaction don't affect stream output."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.plans import governance, tables
from tallyhouse.queries import streams_sql
from tallyhouse.queries.folder import InputFolderSource
from tallyhouse.session import COALESCE_CACHED
from tallyhouse.sources.inputs import INPUT_SCHEMAS
from tallyhouse.sources.key_ranges import FILE_ROWS_SETTING
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.fraud import ALERTS, FraudAlerts, ScoreWriteback
from tallyhouse.streaming.orphans import HELD_DELIVERIES, OrphanRelease
from tallyhouse.streaming.quality import DailyQuality, FeedGovernance
from tallyhouse.streaming.volume import MonthlyVolume
from tests import bank
from tests.bank import customer, make_delivery, score, transaction
from tests.support import (
    assert_tables_equal,
    query_duckdb,
    collect_sorted_rows,
    settings,
)

REFERENCE_SQL = {
    FeedGovernance: streams_sql.STREAM_GOVERNANCE,
    DailyQuality: streams_sql.STREAM_DAILY_QUALITY,
    MonthlyVolume: streams_sql.STREAM_MONTHLY_VOLUME,
    FraudAlerts: streams_sql.STREAM_FRAUD_ALERTS,
    OrphanRelease: streams_sql.STREAM_ORPHAN_RELEASE,
    ScoreWriteback: streams_sql.STREAM_PREDICTION_WRITEBACK,
}

ONE_FILE = 1


def write_feed_file(inbox: Path, feed: str, rows) -> None:
    """Add a file to a feed's directory atomically, since a stream may be watching it."""
    feed_dir = inbox / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(bank.to_arrow_table(rows, INPUT_SCHEMAS[feed]), inbox / filename)
    (inbox / filename).rename(feed_dir / filename)


def run_roughly(job_class, warehouse, data_dir: str, inbox: Path):
    """Run a job on three shuffled files per feed, forcing a crash, a restart and a compaction."""

    class CrashingJob(job_class):
        def commit(self, batch_df, batch_id):
            super().commit(batch_df, batch_id)
            raise RuntimeError(
                "lost after publishing, before Spark could note the batch"
            )

    rows_by_feed = {
        f: pq.read_table(f"{data_dir}/{f}.parquet").to_pylist() for f in job_class.feeds
    }
    for feed, rows in rows_by_feed.items():
        random.Random(3).shuffle(rows)
        write_feed_file(inbox, feed, rows[0::3])
    with pytest.raises(StreamingQueryException, match="lost after publishing"):
        CrashingJob(warehouse).catch_up(str(inbox))
    for feed, rows in rows_by_feed.items():
        write_feed_file(inbox, feed, rows[1::3])
        write_feed_file(inbox, feed, rows[2::3])
    return job_class(warehouse, max_appends=2).catch_up(str(inbox), ONE_FILE).toArrow()


@pytest.fixture(scope="module")
def rough_results(spark, awkward_dir, tmp_path_factory):
    """Run all jobs concurrently against one warehouse, as in production."""
    root = InputFolderSource(spark, awkward_dir).star_warehouse().root
    with ThreadPoolExecutor(len(REFERENCE_SQL)) as pool:
        return {
            job: pool.submit(
                run_roughly,
                job,
                Warehouse(spark, root),
                awkward_dir,
                tmp_path_factory.mktemp("in"),
            )
            for job in REFERENCE_SQL
        }


@pytest.fixture
def loaded(spark, warehouse):
    governance.load_star_only(
        warehouse, *bank.extracts(spark, [customer()], [transaction()])
    )
    return warehouse


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_stream_matches_batch_result_after_crash_recovery(
    rough_results, awkward_dir, job
):
    assert_tables_equal(
        rough_results[job].result(), query_duckdb(awkward_dir, REFERENCE_SQL[job])
    )


def test_correction_retracts_month_with_no_remaining_transactions(loaded, tmp_path):
    job = MonthlyVolume(loaded)
    assert collect_sorted_rows(job.result()) == []
    write_feed_file(tmp_path, "transaction_feed", [make_delivery(1, 1, transaction())])
    assert collect_sorted_rows(job.catch_up(str(tmp_path))) == [("2024-01", 1, 100, 0)]
    correction = transaction(
        transaction_date="2024-02-01", transaction_type="Withdrawal"
    )
    write_feed_file(tmp_path, "transaction_feed", [make_delivery(2, 2, correction)])
    write_feed_file(
        tmp_path, "transaction_feed", [make_delivery(3, 0, transaction(amount=5.0))]
    )
    assert collect_sorted_rows(job.catch_up(str(tmp_path), ONE_FILE)) == [
        ("2024-02", 1, 0, 100)
    ]


def test_running_stream_deduplicates_alerts_on_retry(loaded, tmp_path):
    large_txn = transaction(amount=200_000.01)
    write_feed_file(tmp_path, "transaction_feed", [make_delivery(1, 0, large_txn)])
    query = FraudAlerts(loaded).start(str(tmp_path), every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_feed_file(
            tmp_path, "transaction_feed", [make_delivery(2, 300, large_txn)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(loaded.refresh().folders(ALERTS.table)) == 2
    assert collect_sorted_rows(loaded.read_appended(ALERTS.table), "delivery_id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    "job", [MonthlyVolume, FraudAlerts, ScoreWriteback, OrphanRelease]
)
def test_small_batch_prunes_history_files_by_key(
    spark, loaded, tmp_path, no_broadcast, monkeypatch, job
):
    def make_feed_rows(index: int, hours: int) -> dict[str, dict]:
        key = f"T{index:04}"
        customer_id = f"new {index:04}" if job is OrphanRelease else "C1"
        large_txn = transaction(key, customer_id=customer_id, amount=3e5)
        return {
            "transaction_feed": make_delivery(index + hours, hours, large_txn),
            "customer_feed": make_delivery(
                index + hours, -hours, customer(customer_id)
            ),
            "score_feed": score(key, hours, 0.9),
        }

    def ingest_batch(indices, hours: int) -> None:
        for feed in job.feeds:
            write_feed_file(
                tmp_path,
                feed,
                (make_feed_rows(index, hours)[feed] for index in indices),
            )
        job(loaded).start(str(tmp_path)).awaitTermination()

    def load_and_count(self, table, paths):
        df = original_load(self, table, paths)
        if table in job.logs:
            scanned_row_counts.append(df.count())
        return df

    with settings(
        spark, {FILE_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "1"}
    ):
        ingest_batch(range(2_000), 0)
    scanned_row_counts = []
    original_load = Warehouse._load
    monkeypatch.setattr(Warehouse, "_load", load_and_count)
    ingest_batch([7, 1_500], 10_000)
    assert max(scanned_row_counts) == 200


def test_reload_preserves_streamed_scores_for_unchanged_facts(spark, loaded, tmp_path):
    def reload_warehouse(*transactions) -> None:
        extracts = bank.extracts(spark, [customer()], transactions)
        governance.load(loaded, governance.assess_quality(*extracts))

    reload_warehouse(transaction("T1"), transaction("T2"))
    write_feed_file(
        tmp_path, "score_feed", [score(key, 0, 0.9) for key in ("T1", "T2", "T3")]
    )
    ScoreWriteback(loaded).catch_up(str(tmp_path))
    for _ in range(2):
        reload_warehouse(
            transaction("T1"), transaction("T2", amount=2.0), transaction("T3")
        )
        scores_df = ScoreWriteback(loaded).catch_up(str(tmp_path)).drop("scored_at")
        assert collect_sorted_rows(scores_df) == [
            ("T1", 0.9, 1),
            ("T2", None, -1),
            ("T3", 0.9, 1),
        ]


def test_small_batch_coalesces_output_files(spark, sample_dir):
    warehouse = InputFolderSource(spark, sample_dir).customer_warehouse()
    with settings(
        spark, {"spark.sql.shuffle.partitions": "200", COALESCE_CACHED: "false"}
    ):
        assert len(FeedGovernance(warehouse).catch_up(sample_dir).inputFiles()) == 2


@pytest.mark.parametrize(
    ("n_facts", "pending"), [(2, ["new"]), (50_000, ["T0", "T1", "new"])]
)
def test_stream_merges_pending_scores_only_at_high_score_to_fact_ratio(
    spark, warehouse, tmp_path, n_facts, pending
):
    transactions = [transaction(f"T{n}", amount=n + 1.0) for n in range(n_facts)]
    governance.load_star_only(
        warehouse, *bank.extracts(spark, [customer()], transactions)
    )
    write_feed_file(tmp_path, "score_feed", [score("T0", 5, 0.9), score("new", 5, 0.9)])
    write_feed_file(tmp_path, "score_feed", [score("T1", 5, 0.2)])
    write_feed_file(tmp_path, "score_feed", [score("T0", 4, 0.1)])
    result_df = ScoreWriteback(warehouse, max_appends=2).catch_up(
        str(tmp_path), ONE_FILE
    )
    scored_df = result_df.filter("fraud_predicted != -1").drop("scored_at")
    assert collect_sorted_rows(scored_df) == [("T0", 0.9, 1), ("T1", 0.2, 0)]
    assert result_df.count() == n_facts
    pending_rows = collect_sorted_rows(
        warehouse.read(tables.PENDING_SCORES), "transaction_id"
    )
    assert pending_rows == [(key,) for key in pending]


def test_released_orphans_leave_held_table_and_can_be_backdated(loaded, tmp_path):
    def run_and_collect_releases() -> list:
        return collect_sorted_rows(
            job.catch_up(str(tmp_path)), "delivery_id", "released_at"
        )

    job = OrphanRelease(loaded, max_appends=1)
    hour = timedelta(hours=1)
    orphans = [
        make_delivery(n, 0, transaction(f"T{n}", customer_id=f"C{n}"))
        for n in (2, 3, 4)
    ]
    write_feed_file(tmp_path, "transaction_feed", orphans)
    write_feed_file(tmp_path, "customer_feed", [make_delivery(1, 9, customer("C2"))])
    assert run_and_collect_releases() == [
        (2, bank.BASE_TIMESTAMP + 9 * hour),
        (3, None),
        (4, None),
    ]
    assert collect_sorted_rows(loaded.read(HELD_DELIVERIES), "delivery_id") == [
        (3,),
        (4,),
    ]

    write_feed_file(tmp_path, "customer_feed", [make_delivery(2, 9, customer("C3"))])
    assert run_and_collect_releases() == [
        (2, bank.BASE_TIMESTAMP + 9 * hour),
        (3, bank.BASE_TIMESTAMP + 9 * hour),
        (4, None),
    ]
    assert collect_sorted_rows(loaded.read(HELD_DELIVERIES), "delivery_id") == [(4,)]

    write_feed_file(
        tmp_path,
        "customer_feed",
        [make_delivery(n + 1, n, customer(f"C{n}")) for n in (2, 3)],
    )
    assert run_and_collect_releases() == [
        (2, bank.BASE_TIMESTAMP + 2 * hour),
        (3, bank.BASE_TIMESTAMP + 3 * hour),
        (4, None),
    ]


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, loaded, tmp_path):
    batch_df = bank.to_dataframe(
        spark, [make_delivery(1, 0, transaction())], schemas.TRANSACTION_DELIVERY
    )
    DailyQuality(loaded).commit(batch_df, 0)
    with pytest.raises(RuntimeError, match="is gone"):
        DailyQuality(loaded).start(str(tmp_path))
