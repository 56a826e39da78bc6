import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tallyhouse.llm import bin_packing, packing, queries
from tallyhouse.llm.tokenizer import ByteBpe
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LENGTHS_STRATEGY = st.lists(st.integers(1, 30), max_size=11)


@cache
def fewest_bins(items: tuple, rooms: tuple = ()) -> int:
    if not items:
        return len(rooms)
    remaining, item = items[:-1], items[-1]
    placements = [
        rooms[:n] + (free_space - item,) + rooms[n + 1 :]
        for n, free_space in enumerate((*rooms, 30))
    ]
    return min(
        fewest_bins(remaining, tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


def assert_gapless(packed_df, capacity) -> int:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@given(LENGTHS_STRATEGY)
@settings(max_examples=400, deadline=None)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, residual = bin_packing.reduce_by_dominance(Counter(items), 30)
    remaining = tuple(sorted(Counter(residual).elements()))
    assert fixed_bins.total() + fewest_bins(remaining) == fewest_bins(
        tuple(sorted(items))
    )


def test_dominance_reduction_fixes_bins_of_one_to_three_items():
    histogram = {99: 1, 60: 10**9, 40: 10**9, 50: 1, 26: 1, 20: 1}
    fixed_bins, residual = bin_packing.reduce_by_dominance(histogram, 100)
    assert (fixed_bins, residual) == ({(99,): 1, (60, 40): 10**9, (50, 26, 20): 1}, {})


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    bins = bin_packing.best_fit_decreasing(Counter(items), 30)
    assert sorted(map(sum, bins.elements())) == sorted(loads)

    plan = list(bin_packing.plan_bins(Counter(items), 30).elements())
    assert sorted(item for pattern in plan for item in pattern) == sorted(items)
    assert all(sum(pattern) <= 30 for pattern in plan)


@given(st.text() | st.text("ab 1's\n\t \x1c.é漢🙂"))
@settings(deadline=None)
def test_token_ids_match_tokenizers_library(tokenizer, encode, text):
    for variant in (text, f"{text}<|endoftext|>{text}"):
        assert tokenizer.encode(variant).tolist() == encode(variant)


@pytest.mark.parametrize("unit", [" ", "a", "\n", "-", "7"])
def test_encodes_very_long_pre_token(tokenizer, encode, unit):
    text = f"x{unit * 1_100_000}x y"
    assert tokenizer.encode(text).tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_splits_and_packs_sample_data_with_little_padding(spark, larger_dir, encode):
    expected = []
    for doc_id, text in read_sample_rows(larger_dir, "documents", "doc_id", "text"):
        ids = np.array([*encode(text), 0], "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece_index, piece in enumerate(np.split(ids, starts[1:])):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    starts[piece_index],
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    packed_df = queries.packed_sequences(spark, larger_dir)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        assert_gapless(packed_df, 2048) <= 1.01 * sum(row[3] for row in expected) / 2048
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, tokenizer, encode
):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_text(20_000, 1)),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, rows[1]]))
    pieces_df = packing.split_into_pieces(docs_df, tokenizer, 64).withColumn(
        "rank", lit("own")
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert_gapless(packed_df, 64)
    assert collect_sorted_rows(
        packed_df.filter("doc_id < 5"), "doc_id", "piece", "length", "rank"
    ) == [
        (1, 0, 1, "own"),
        *[(2, 0, 1, "own")] * 2,
        (3, 0, 64, "own"),
        (4, 0, 1, "own"),
        (4, 1, 64, "own"),
    ]
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    ids_by_doc = defaultdict(list)
    for row in packed_df.dropDuplicates(["doc_id", "piece"]).orderBy("piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert ids_by_doc == {doc_id: [*encode(text), 0] for doc_id, text in rows}


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, either_plan):
    length = when(col("id") % 3 == 0, 7).otherwise(col("id") % 50 + 1)
    pieces_df = spark.range(6000).withColumn("length", length)
    packed_df = packing.pack_pieces(pieces_df, 50)
    assert_gapless(packed_df, 50)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(3), 50)
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(table(spark, [(length,)], "length long"), 8)


def test_empty_input(spark):
    assert queries.sequence_layout(documents(spark, [])).isEmpty()
