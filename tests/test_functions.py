from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label, parse_date, utc_date, weekday_name
from tallyhouse.functions.missing import replace_missing_with_null
from tallyhouse.functions.ratios import percent
from tallyhouse.functions.segments import credit_band
from tallyhouse.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema
from tallyhouse.session import create_local_dataframe
from tests.bank import INF, NAN
from tests.support import collect_sorted_rows, settings


def apply_to_values(spark, column_fn, data_type, values) -> dict:
    df = create_local_dataframe(
        spark, [(value,) for value in values], schema(value=data_type)
    )
    results = df.select(column_fn(col("value"))).collect()
    return {value: row[0] for value, row in zip(values, results, strict=True)}


def test_parse_date_accepts_only_valid_year_month_day_strings(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "2024",
            "2024-01",
            "2023-02-29",
            "1900-02-29",
            "0000-01-01",
            "2024-00-10",
        ]
        + ["00/00/0000", "+2024-01-05", "12024-01-05", "2024-01-05 ", "2024-01-05\n"]
        + ["2024-01-05T00:00", "2024-001-05", "२०२४-01-05"]
    )
    assert apply_to_values(spark, parse_date, TEXT, valid | invalid) == valid | invalid


def test_date_labels_handle_date_skipped_by_session_time_zone(spark):
    skipped_date = date(2011, 12, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert apply_to_values(spark, weekday_name, DATE, [skipped_date]) == {
            skipped_date: "Friday"
        }
        assert list(
            apply_to_values(spark, month_label, DATE, [date(987, 6, 5)]).values()
        ) == ["0987-06"]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2024)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert apply_to_values(spark, utc_date, TIMESTAMP, timestamps) == {
            t: t.date() for t in timestamps
        }


def test_only_missing_values_are_replaced_with_null(spark):
    df = create_local_dataframe(
        spark, [("", NAN, 0), (" ", INF, None)], schema(t=TEXT, d=DOUBLE, i=INT)
    )
    assert collect_sorted_rows(replace_missing_with_null(df)) == [
        (None, None, 0),
        (" ", INF, None),
    ]
    assert collect_sorted_rows(replace_missing_with_null(df.drop("d"))) == [
        (None, 0),
        (" ", None),
    ]


def test_rupee_labels(spark):
    labels = {
        0.49: "₹0",
        2.5: "₹3",
        12_345.5: "₹12,346",
        99_999.5: "₹100,000",
        100_000.0: "₹1.00L",
        100_500.0: "₹1.01L",
        9_999_999.99: "₹100.00L",
        10_000_000.0: "₹1.00Cr",
        26_750_000.0: "₹2.68Cr",
        123_456_789_012.0: "₹12345.68Cr",
    }
    assert apply_to_values(spark, money.rupee_label, DOUBLE, labels) == labels


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([], 0.0),
        ([None], 0.0),
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.1] * 1000, 100.0),
        ([1e14, 0.01, -1e14], 0.01),
        ([1e300, 5.0], 1e300),
    ],
)
def test_totals_are_exact_and_never_overflow(spark, amounts, total):
    df = create_local_dataframe(
        spark, [(amount,) for amount in amounts], schema(amount=DOUBLE)
    )
    assert df.agg(money.total(col("amount"))).first()[0] == total


def test_percent_rounds_half_up(spark):
    cases = {
        (1, 800): 0.13,
        (201, 20_000): 1.01,
        (2, 3): 66.67,
        (0, 0): None,
        (10**15, 10**16): 10,
    }
    df = create_local_dataframe(spark, cases, schema(part=LONG, whole=LONG))
    actual = df.select("*", percent(col("part"), col("whole"))).collect()
    assert {(part, whole): pct for part, whole, pct in actual} == cases


def test_credit_band_bounds_are_inclusive(spark):
    bands = {
        300: "Poor",
        499: "Poor",
        500: "Fair",
        649: "Fair",
        650: "Good",
        749: "Good",
    }
    bands |= {
        750: "Excellent",
        900: "Excellent",
        299: "Unknown",
        901: "Unknown",
        None: "Unknown",
    }
    assert apply_to_values(spark, credit_band, INT, bands) == bands
