"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. Its leaves are short segments of whole pre-tokens, and each node
stores the character and token counts of its subtree. An edit locates the affected leaves, expands
the range until both ends are safe token boundaries, re-encodes only that region, and updates the
ancestor sums. The tree is a regular column, so it can be persisted and updated in a later run.
"""

from collections.abc import Sequence
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, get, sort_array, struct

from tallyhouse.llm.frames import join_lookup, null_to_empty, unwrap_rows, wrap_rows
from tallyhouse.llm.tasks import arrow_schema, ship_library, iter_text_chunks
from tallyhouse.llm.tokenizer import ByteBpe, split_into_segments, is_safe_boundary
from tallyhouse.sources.scratch import materialize

LEAF_CHARS = 256

_TREE = "chars array<int>, tokens array<int>"
_EDITED = (
    "text string, tree struct<chars: array<int>, tokens: array<int>>, reencoded long"
)


def build_token_trees(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` columns for each row's full text, of any length.

    Null or empty text has zero tokens, and special tokens are treated as plain text. Duplicate rows
    are preserved, existing columns with these names are replaced, and empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    tree_type = pa.struct(arrow_schema(_TREE))

    @arrow_udf(_TREE)
    def build_trees(texts: pa.Array) -> pa.Array:
        trees = (
            TokenTree.build(text.as_py(), tokenizer_bc.value).sums() for text in texts
        )
        return pa.array(trees, tree_type, size=len(texts))

    wrapped_df = wrap_rows(docs, tree=build_trees(null_to_empty(text_col)))
    return unwrap_rows(wrapped_df, token_tree=col("tree"), n_tokens=_root("tree"))


def with_edits(
    docs: DataFrame, edit_log: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Add an ``edits`` column with each document's sorted edits, or null if it has none.

    ``edit_log`` has the ID column, ``edit_no``, ``start``, ``removed`` and ``inserted``. Edits are
    deduplicated and sorted by ``edit_no``, with ties broken by the remaining fields. Edits with a
    null or unmatched ID are ignored. Each document's edits, like its text, must fit in memory.
    """
    sorted_edits = sort_array(
        collect_set(struct("edit_no", "start", "removed", "inserted"))
    )
    edits_df = materialize(
        edit_log.groupBy(col(id_col).alias("id")).agg(sorted_edits.alias("edits"))
    )
    joined_df = join_lookup(wrap_rows(docs, id=col(id_col)), edits_df, "id", "left")
    return unwrap_rows(joined_df, edits=col("edits"))


def apply_edits(
    trees: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Apply each row's ``edits`` and update its text, ``token_tree`` and ``n_tokens``.

    An edit replaces ``removed`` code points at ``start`` with ``inserted``. Offsets are zero-based
    and refer to the text after all previous edits. Ranges are clamped to the text, and null fields
    default to 0 or an empty string. Null text is treated as empty, but stays null if there are no
    edits. ``edits`` is dropped and ``chars_reencoded`` is added; all other columns and duplicate
    rows are preserved.
    """
    ship_library(trees.sparkSession)
    tokenizer_bc = trees.sparkSession.sparkContext.broadcast(tokenizer)
    edited_type = pa.struct(arrow_schema(_EDITED))

    def edit_row(row: dict) -> tuple:
        if not row["edits"]:
            return row["text"], row["tree"], 0
        tree = TokenTree(row["text"] or "", tokenizer_bc.value, **row["tree"])
        chars_reencoded = sum(
            tree.replace(
                edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or ""
            )
            for edit in row["edits"]
            if edit is not None
        )
        return tree.text, tree.sums(), chars_reencoded

    @arrow_udf(_EDITED)
    def edit_rows(texts: pa.Array, sums: pa.Array, edits: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            [pa.record_batch({"text": texts, "tree": sums, "edits": edits})]
        )
        return pa.concat_arrays(
            [
                pa.array(map(edit_row, chunk.to_pylist()), edited_type)
                for chunk in chunks
            ]
        )

    return unwrap_rows(
        wrap_rows(trees, edited=edit_rows(text_col, "token_tree", "edits")),
        **{text_col: col("edited.text")},
        token_tree=col("edited.tree"),
        n_tokens=_root("edited.tree"),
        chars_reencoded=col("edited.reencoded"),
    ).drop("edits")


class TokenTree:
    """Segment tree of a text's character and token counts.

    Node 1 is the root, and the children of node ``n`` are 2n and 2n + 1.
    """

    def __init__(
        self, text: str, tokenizer: ByteBpe, chars: list[int], tokens: list[int]
    ):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self._tokenizer = tokenizer

    @classmethod
    def build(cls, text: str, tokenizer: ByteBpe) -> "TokenTree":
        segments = split_into_segments(text, LEAF_CHARS)
        chars = list(map(len, segments))
        tokens = list(map(tokenizer.count, segments))
        return cls(text, tokenizer, _build_sum_tree(chars), _build_sum_tree(tokens))

    def sums(self) -> dict[str, list[int]]:
        return {"chars": self.chars, "tokens": self.tokens}

    def replace(self, start: int, removed: int, inserted: str) -> int:
        """Apply one edit and return the number of characters re-encoded."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        length_delta = len(inserted) - (end - start)
        self.text = self.text[:start] + inserted + self.text[end:]

        # Tree offsets refer to the pre-edit text until the leaves are replaced.
        first_leaf, left, _ = self._leaf_at(start)
        while not is_safe_boundary(self.text, left):
            first_leaf, left, _ = self._leaf_at(left - 1)
        last_leaf, _, right = self._leaf_at(max(start, end - 1))
        while not is_safe_boundary(self.text, right + length_delta):
            last_leaf, _, right = self._leaf_at(right)

        region = self.text[left : right + length_delta]
        self._replace_leaves(first_leaf, last_leaf + 1, region)
        return len(region)

    def _leaf_at(self, place: int) -> tuple[int, int, int]:
        """Return ``(node, start, end)`` for the leaf at an offset (the last if past the end)."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start, start + self.chars[node]

    def _replace_leaves(self, first: int, end: int, region: str) -> None:
        """Split ``region`` across the existing leaves, or rebuild the tree if they grow too big."""
        num_leaves = end - first
        leaf_size = len(region) // num_leaves + 1
        segments = split_into_segments(
            region, leaf_size if leaf_size <= 4 * LEAF_CHARS else LEAF_CHARS
        )
        segments += [""] * (num_leaves - len(segments))
        for sums, count_fn in ((self.chars, len), (self.tokens, self._tokenizer.count)):
            leaves = list(map(count_fn, segments))
            if len(leaves) == num_leaves:
                _update_sum_tree(sums, first, leaves)
            else:
                sums[:] = _build_sum_tree(
                    [*sums[len(sums) // 2 : first], *leaves, *sums[end:]]
                )


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    """Build an array-backed sum tree from the non-zero leaves."""
    level = [leaf for leaf in leaves if leaf] or [0]
    level += [0] * (2 ** (len(level) - 1).bit_length() - len(level))
    tree = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


def _update_sum_tree(sums: list[int], first: int, leaves: list[int]) -> None:
    last = first + len(leaves) - 1
    sums[first : last + 1] = leaves
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _root(tree: str) -> Column:
    return get(f"{tree}.tokens", 1).cast("long")
