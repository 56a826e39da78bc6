from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import token_counts
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.token_counts import (
    TokenTree,
    apply_edits,
    build_token_trees,
    with_edits,
)
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDIT_LOG_SCHEMA = "doc_id long, edit_no long, start long, removed long, inserted string"
TEXT_STRATEGY = st.text("the  sl'\n\t\x1c .-19é漢。🙂", max_size=80)


@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 90), st.integers(0, 25), TEXT_STRATEGY), max_size=8
    ),
)
@settings(max_examples=500, deadline=None)
def test_tree_counts_stay_correct_after_arbitrary_edits(tokenizer, encode, text, edits):
    with patch.object(token_counts, "LEAF_CHARS", 3):
        tree = TokenTree.build(text, tokenizer)
        assert tree.tokens[1] == len(encode(text))
        for start, removed, inserted in edits:
            tree.replace(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed :]
            assert tree.text == text
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encode(text)))


def test_token_counts_match_reference_on_sample_data(
    spark, sample_dir, tokenizer, encode
):
    trees_df = build_token_trees(read_table(spark, sample_dir, "documents"), tokenizer)
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(trees_df, "doc_id", "n_tokens") == sorted(
        (n, len(encode(t))) for n, t in docs
    )


def test_materialized_trees_reencode_incrementally_across_edits(
    spark, tokenizer, encode
):
    text = generate_text(30_000, 1)
    trees_df = build_token_trees(documents(spark, [(1, text)]), tokenizer)
    for start in (100_003, 7, len(text) - 2):
        edits_df = table(spark, [(1, 1, start, 4, "it's new")], EDIT_LOG_SCHEMA)
        trees_df = materialize(apply_edits(with_edits(trees_df, edits_df), tokenizer))
        text = f"{text[:start]}it's new{text[start + 4 :]}"
        assert trees_df.first().chars_reencoded < 4 * token_counts.LEAF_CHARS
    assert collect_sorted_rows(trees_df, "text", "n_tokens") == [
        (text, len(encode(text)))
    ]


def test_edge_case_rows_and_edits(spark, tokenizer, encode, either_plan):
    rows = [
        (None, "no id"),
        (1, None),
        (2, None),
        (3, ""),
        *[(4, "one two")] * 2,
        (5, "all gone"),
    ]
    edits = [
        (2, 1, None, None, "from nothing"),
        (4, 2, 0, 4, None),
        *[(4, 1, 99, 5, "s")] * 2,
        (5, None, -3, 99, ""),
        (None, 1, 0, 1, "x"),
        (77, 1, 0, 1, "x"),
    ]
    trees_df = build_token_trees(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    edited_df = apply_edits(
        with_edits(trees_df, table(spark, edits, EDIT_LOG_SCHEMA)), tokenizer
    )
    expected = [
        (None, "no id"),
        (1, None),
        (2, "from nothing"),
        (3, ""),
        *[(4, "twos")] * 2,
        (5, ""),
    ]
    assert collect_sorted_rows(edited_df, "doc_id", "text", "n_tokens", "tree") == [
        (doc_id, text, len(encode(text)), "own tree") for doc_id, text in expected
    ]


def test_empty_input(spark, tokenizer):
    trees_df = build_token_trees(documents(spark, []), tokenizer)
    assert apply_edits(
        with_edits(trees_df, table(spark, [], EDIT_LOG_SCHEMA)), tokenizer
    ).isEmpty()
