"""Archive crawled pages as WARC with payload deduplication, and audit the archive."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    encode,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from tallyhouse.llm.frames import join_lookup, null_to_empty
from tallyhouse.llm.warc_source import read_warc, write_warc
from tallyhouse.sources.scratch import materialize, scratch_scope

MIN_REVISIT_BYTES = 100

# Standard WARC profile for a revisit record with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` (of any length).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    stored as a response and the rest as revisits that refer to it. Null HTML becomes an empty
    payload, and the header for a null URL or ID is omitted. Pages without an ID are always stored
    as responses. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input creates an empty directory.
    """
    payload = encode(null_to_empty("html"), "UTF-8")
    payloads_df = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": sha2("payload", 256), "size": octet_length("payload")}
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = col("page_id") > col("first")
    with scratch_scope():
        duplicate_digests = materialize(
            payloads_df.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        records = join_lookup(payloads_df, duplicate_digests, "digest", "left").select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            lit(warc_date).alias("date"),
            col("url").alias("target_uri"),
            "page_id",
            concat(lit("sha256:"), "digest").alias("payload_digest"),
            when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
            when(is_revisit, _record_id("first")).alias("refers_to"),
            lit("application/http; msgtype=response").alias("content_type"),
            concat(lit(_HTTP_HEAD), "size").alias("http_head"),
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        )
        write_warc(records, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Audit an archive written by :func:`archive_pages` by reading back its payloads.

    Returns one row per record with ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` (a revisit's original page ID), ``url`` and ``is_intact``
    (whether the payload matches its digest header). Revisits take their size and digest from the
    referenced response, or have nulls if that response is missing.
    """

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = "record_type string, page_id long, target_uri string, payload_digest string, "
        return read_warc(
            spark, path, schema + extra_fields, col("record_type") == record_type
        )

    payload_metadata = {
        "size": octet_length("payload").cast("long"),
        "digest": sha2("payload", 256),
    }
    raw_responses = read_records("response", "record_id string, payload binary")
    responses = materialize(raw_responses.withColumns(payload_metadata).drop("payload"))
    revisits = materialize(read_records("revisit", "refers_to string"))
    referenced_responses = materialize(
        responses.select("record_id", "page_id", "size", "digest")
        .toDF("refers_to", "original", "size", "digest")
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .distinct()
    )
    resolved_revisits = join_lookup(revisits, referenced_responses, "refers_to", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        col("size").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        "record_type",
        col("original").alias("refers_to"),
        col("target_uri").alias("url"),
        concat(lit("sha256:"), "digest")
        .eqNullSafe(col("payload_digest"))
        .alias("is_intact"),
    )


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID and retries reuse it."""
    md5_hex = md5(concat_ws(" ", id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
