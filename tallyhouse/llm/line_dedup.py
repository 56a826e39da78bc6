"""Remove boilerplate lines that appear on too large a fraction of a site's pages.

Uses only built-in DataFrame functions. Lines are shuffled as 64-bit hash keys and counted with
map-side partial aggregation, so hot hosts and hot lines don't cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode_outer,
    get,
    lit,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.frames import (
    join_lookup,
    broadcast_if_small,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.llm.urls import extract_host
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3

_WHITESPACE_CHARS = " \t\r\f\v"


def drop_boilerplate_lines(
    pages: DataFrame,
    address_col: str = "url",
    id_col: str = "doc_id",
    text_col: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from each row's text and add ``n_lines`` and ``n_lines_dropped``.

    A line is boilerplate if it appears on more than ``ratio`` of a host's pages and on at least
    ``min_pages`` of them, so a single-page host keeps its text. Lines are split on ``\\n`` and
    trimmed for comparison. Blank lines and all other retained lines are unchanged.

    Rows without a URL are grouped as one host. A null or empty text is left as is and counts as a
    page, and each duplicate row counts separately. Texts may have any length and ids may be null.
    Existing ``n_lines`` and ``n_lines_dropped`` columns are replaced, and all others pass through.
    Empty input returns an empty DataFrame.
    """
    wrapped_df = wrap_rows(
        pages,
        page=struct(
            col(id_col).alias("id"), xxhash64(address_col, text_col).alias("hash")
        ),
        host=extract_host(address_col),
    )
    text = col("row")[text_col]
    lines = split(text, "\n")
    with scratch_scope():
        keyed_df = wrapped_df.select(
            "page", "host", _line_keys(col("host"), lines).alias("keys")
        )
        boilerplate_keys = materialize(
            _find_boilerplate_keys(keyed_df, ratio, min_pages)
        )
        exploded_df = keyed_df.select(
            "page", posexplode_outer("keys").alias("number", "key")
        )
        lines_to_drop = materialize_result(
            join_lookup(exploded_df, boilerplate_keys, "key", "left_semi")
            .groupBy("page")
            .agg(collect_set("number").alias("dropped"))
        )

    joined_df = wrapped_df.join(
        broadcast_if_small(lines_to_drop), "page", "left"
    ).withColumn("lines", lines)
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    return unwrap_rows(
        joined_df,
        **{text_col: when(col("dropped").isNull(), text).otherwise(cleaned_text)},
        n_lines=zeroifnull(array_size("lines")),
        n_lines_dropped=zeroifnull(array_size("dropped")),
    )


def _line_keys(host: Column, lines: Column) -> Column:
    """Return a hash of the host and trimmed content for each line, or null for blank lines."""

    def hash_line(line: Column) -> Column:
        content = btrim(line, lit(_WHITESPACE_CHARS))
        return when(content != "", xxhash64(host, content))

    return transform(lines, hash_line)


def _find_boilerplate_keys(
    keyed_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``key`` of each line that is frequent enough on its host to be boilerplate."""
    host_page_counts = materialize(
        keyed_df.groupBy("host").agg(count("*").alias("host_pages"))
    )
    repeated_lines = materialize(
        keyed_df.select("host", explode_outer(array_distinct("keys")).alias("key"))
        .groupBy("host", "key")
        .agg(count("key").alias("pages"))
        .filter(col("pages") >= max(min_pages, 1))
    )
    page_fraction = col("pages") / col("host_pages")
    return (
        join_lookup(repeated_lines, host_page_counts, "host")
        .filter(page_fraction > ratio)
        .select("key")
    )
