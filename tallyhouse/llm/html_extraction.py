"""Main text extraction that detects a site's template by diffing neighbouring pages.

Pages are sorted by host and URL path, and the nearest pages on the same host serve as references.
Lines are aligned by longest common subsequence (LCS), and shared lines are removed. Only line
hashes are compared, in small batches of neighbouring pages, so a host of any size is distributed
across the cluster. Consecutive duplicates of an article count as one neighbour, so they don't
crowd out other reference pages.

Diffing can't detect boilerplate that varies between pages, such as ads and comments, and a host
may have only one page. Lines therefore come from ``html_lines``, which removes the boilerplate
that can be identified from markup alone.
"""

from collections import Counter
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.frames import join_lookup
from tallyhouse.llm.html_lines import PageLines, extract_page_lines
from tallyhouse.llm.tasks import map_groups, map_texts
from tallyhouse.llm.urls import extract_host, extract_path
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.session import get_parallelism
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope

NUM_REFERENCE_PAGES = 4

# (min, max) number of reference pages, which must all agree to drop a line marked up as content.
MARKUP_OVERRIDE_REFERENCE_PAGES = (4, 8)

# Search this many articles on either side for reference pages. Tasks process pages in batches.
_MAX_RANK_DISTANCE = 8
_PAGE_BATCH_SIZE = 128


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, URL, main ``text`` (blocks separated by two ``\\n``) and ``n_chars``.

    A line is dropped if most reference pages share it. If the markup identifies it as article
    content, all of them must share it. Duplicates and other versions of the same article are not
    used as references, so duplicate rows and mirrors keep their text.

    The full HTML is parsed, however long or malformed; null is treated as empty and yields empty
    text. A page whose URL is null or has no host has no reference pages. Ties in URL order are
    broken by content, and ids may be null. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    keyed_df = pages.select(
        col(id_col).cast("long").alias("id"),
        col(url_col).alias("url"),
        col(html_col).alias("text"),
        concat_ws(" ", xxhash64(url_col), xxhash64(html_col)).alias("page"),
    )
    with scratch_scope():
        batched_df = _batch_pages(
            _rank_pages(_build_page_outlines(keyed_df).dropDuplicates(["page"]))
        )
        lines_to_drop = materialize_result(
            map_groups(
                batched_df,
                ["host", "run"],
                _compare_page_batch,
                "page string, drop array<int>",
            )
        )
    joined_df = join_lookup(keyed_df, lines_to_drop, "page", "left").drop("page")
    texts = map_texts(joined_df, _build_main_text, "id long, url string, text string")
    return texts.withColumn("n_chars", length("text").cast("long")).withColumnsRenamed(
        {"id": id_col, "url": url_col}
    )


def find_lcs_indices(lines: Sequence[int], other_lines: Sequence[int]) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    common = set(lines).intersection(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common]
    lcs_indices = _hirschberg(
        [lines[i] for i in indices], [line for line in other_lines if line in common]
    )
    return [indices[i] for i in lcs_indices]


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Compute line hashes and lengths for each page that has a host and at least one line."""

    def build_outlines(chunk: pa.RecordBatch) -> dict:
        parsed = [extract_page_lines(html) for html in chunk["text"].to_pylist()]
        return {
            **{name: chunk[name] for name in ("page", "host", "path")},
            "headline": [
                _hash_line(page.headline) if page.headline else None for page in parsed
            ],
            "article": list(map(_article_key, parsed)),
            "is_marked": [page.is_marked for page in parsed],
            "lines": [list(map(_hash_line, page.lines)) for page in parsed],
            "sizes": [list(map(len, page.lines)) for page in parsed],
        }

    url_parts_df = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).drop("id", "url")
    return map_texts(
        url_parts_df.filter(col("host") != ""),
        build_outlines,
        "page string, host string, path string, headline long, article long, is_marked boolean, "
        "lines array<long>, sizes array<int>",
    ).filter(size("lines") > 0)


def _article_key(page: PageLines) -> int:
    """Return a dedup key from the headline and longest line, or all lines without a headline."""
    lines = (
        [page.headline, max(page.lines, key=len, default="")]
        if page.headline
        else page.lines
    )
    return _hash_line("\n".join(lines))


def _rank_pages(outlines: DataFrame) -> DataFrame:
    """Assign a per-host ``number`` in URL order and a ``rank`` shared by consecutive duplicates.

    ``leads`` flags the first page of each rank, which represents the rank as a reference page.
    """
    sort_key = struct("path", "article", "page")
    parallelism = get_parallelism(outlines.sparkSession)
    numbered_df = add_running_totals(
        outlines, ["host"], sort_key, {"number": lit(1)}, min_slices=parallelism
    )
    join_keys = ["host", "number"]
    row_number = col("number")
    previous_df = numbered_df.select(
        "host", (row_number + 1).alias("number"), col("article").alias("before")
    )
    is_rank_start = ~col("article").eqNullSafe(col("before"))
    start_flags = numbered_df.join(previous_df, join_keys, "left").select(
        *join_keys, is_rank_start.alias("leads")
    )
    increments = {"rank": col("leads").cast("long")}
    ranks = add_running_totals(
        start_flags, ["host"], row_number, increments, min_slices=parallelism
    )
    return materialize(numbered_df.join(ranks, join_keys))


def _batch_pages(ranked_df: DataFrame) -> DataFrame:
    """Batch the pages, adding the first page of each nearby rank as a candidate reference."""
    pages = ranked_df.withColumn("run", floor(col("number") / _PAGE_BATCH_SIZE))
    rank_range = sequence(
        F.min("rank") - _MAX_RANK_DISTANCE, F.max("rank") + _MAX_RANK_DISTANCE
    )
    candidate_ranks = pages.groupBy("host", "run").agg(
        explode(rank_range).alias("rank")
    )
    candidates = ranked_df.filter("leads").join(candidate_ranks, ["host", "rank"])
    return pages.withColumn("is_candidate", lit(False)).unionByName(
        candidates.withColumn("is_candidate", lit(True))
    )


def _compare_page_batch(run: pa.Table) -> dict:
    rows, lines_to_drop = run.to_pylist(), {}
    candidates = {row["rank"]: row for row in rows if row["is_candidate"]}
    for page in rows:
        if not page["is_candidate"]:
            ranks = (
                page["rank"] + offset
                for offset in range(-_MAX_RANK_DISTANCE, _MAX_RANK_DISTANCE + 1)
                if offset
            )
            neighbours = [candidates[rank] for rank in ranks if rank in candidates]
            if template_indices := _find_template_lines(page, neighbours):
                lines_to_drop[page["page"]] = template_indices
    return {"page": list(lines_to_drop), "drop": list(lines_to_drop.values())}


def _find_template_lines(page: dict, neighbours: list[dict]) -> list[int]:
    def distance(other: dict) -> tuple[int, int]:
        return -len(commonprefix([page["path"], other["path"]])), abs(
            other["rank"] - page["rank"]
        )

    min_refs, max_refs = (
        MARKUP_OVERRIDE_REFERENCE_PAGES
        if page["is_marked"]
        else (1, NUM_REFERENCE_PAGES)
    )
    votes, num_refs = Counter(), 0
    for other in sorted(neighbours, key=distance):
        shared_indices = find_lcs_indices(page["lines"], other["lines"])
        if other["lines"] and not _is_same_article(page, other, shared_indices):
            votes.update(shared_indices)
            num_refs += 1
        if num_refs == max_refs:
            break
    min_votes = max(min_refs, num_refs if page["is_marked"] else num_refs // 2 + 1)
    return [i for i, count in votes.items() if count >= min_votes]


def _is_same_article(page: dict, other: dict, shared_indices: list[int]) -> bool:
    """Return whether ``other`` shares every line of ``page``, or its headline and longest line."""
    if len(shared_indices) == len(page["lines"]):
        return True
    same_headline = (
        page["headline"] is not None and page["headline"] == other["headline"]
    )
    return same_headline and page["sizes"].index(max(page["sizes"])) in shared_indices


def _hirschberg(a: list[int], b: list[int]) -> list[int]:
    """Return the indices in ``a`` of an LCS with ``b``, using linear space (Hirschberg, 1975)."""
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    inner_a = a[prefix_len : len(a) - suffix_len]
    inner_b = b[prefix_len : len(b) - suffix_len]
    if len(inner_a) > 1 and inner_b:
        mid = len(inner_a) // 2
        forward = _lcs_lengths(inner_a[:mid], inner_b)
        backward = _lcs_lengths(inner_a[mid:][::-1], inner_b[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        inner_indices = _hirschberg(inner_a[:mid], inner_b[:split])
        inner_indices += [mid + i for i in _hirschberg(inner_a[mid:], inner_b[split:])]
    else:
        inner_indices = [0] if inner_a and inner_a[0] in inner_b else []
    return [
        *range(prefix_len),
        *(prefix_len + i for i in inner_indices),
        *range(len(a) - suffix_len, len(a)),
    ]


def _lcs_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length between ``a`` and each prefix of ``b``."""
    values = np.array(b)
    lengths = np.zeros(len(b) + 1, np.int32)
    for item in a:
        extended = lengths[:-1] + (values == item)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], extended))
    return lengths


def _build_main_text(chunk: pa.RecordBatch) -> dict:
    def strip_template(html: str | None, template_indices: list[int] | None) -> str:
        return "\n\n".join(
            extract_page_lines(html).article_without(set(template_indices or ()))
        )

    texts = map(strip_template, chunk["text"].to_pylist(), chunk["drop"].to_pylist())
    return {"id": chunk["id"], "url": chunk["url"], "text": list(texts)}


def _hash_line(line: str) -> int:
    return xxh3_64_intdigest(line.encode()) >> 1
