import random
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.fixture(params=["compared", "looked up"])
def either_check(request, monkeypatch):
    if request.param == "looked up":
        monkeypatch.setattr(decontamination, "MAX_CONTEXTS", 0)


def find_contamination_brute_force(docs, items):
    """For each document, find the benchmark items with enough matches in a 13-word window."""

    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    inverted_index = defaultdict(list)
    min_matches = {}
    for item_id, text in items:
        min_matches[item_id] = min(len(tokenize(text)), 11)
        for pos, word in enumerate(tokenize(text)):
            inverted_index[word].append((item_id, pos))
    results = []
    for doc_id, text in docs:
        diagonals = defaultdict(list)
        for pos, word in enumerate(tokenize(text)):
            for item_id, item_pos in inverted_index.get(word, ()):
                diagonals[item_id, pos - item_pos].append(pos)
        matched_ids = {
            item_id
            for (item_id, _), positions in diagonals.items()
            if min_matches[item_id] >= 8
            and any(
                last - first < 13
                for first, last in zip(positions, positions[min_matches[item_id] - 1 :])
            )
        }
        results.append((doc_id, bool(matched_ids), sorted(matched_ids)))
    return sorted(results)


def test_seed_masks_tolerate_any_two_substitutions():
    seeds = [
        {shift + pos for pos, char in enumerate(mask) if char == "#"}
        for mask in MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for positions in combinations(range(WINDOW), MAX_SUBSTITUTIONS):
        assert any(seed.isdisjoint(positions) for seed in seeds)


def test_flags_passages_with_two_substitutions_but_not_three(spark, either_plan):
    item = words(13, 1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = [
        ["x" if n in positions else w for n, w in enumerate(item)]
        for positions in substitutions
    ]
    docs = [
        (n, " ".join(words(n % 3, n + 2) + passage))
        for n, passage in enumerate(passages)
    ]
    report = build_contamination_report(
        documents(spark, docs), table(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(report, "doc_id", "contaminated") == [
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    ]


def test_matches_brute_force_with_many_near_misses(spark, either_check):
    rng = random.Random(3)
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(6, 30)))) for n in range(25)
    ]
    docs = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(0, 900)))) for n in range(150)
    ]
    report = build_contamination_report(
        documents(spark, docs), table(spark, items, ITEM_SCHEMA)
    )
    expected = find_contamination_brute_force(docs, items)
    assert collect_sorted_rows(report, "doc_id", "contaminated", "item_ids") == expected
    assert 10 < sum(contaminated for _, contaminated, _ in expected) < 140


def test_common_phrase_alone_is_not_contamination(spark, either_plan, monkeypatch):
    phrase = words(8, 0)
    texts = [words(2, n) + phrase + words(6, 1000 + n) for n in range(1, 201)]
    items = list(enumerate(map(" ".join, texts)))
    contaminated = [
        texts[n][n % 3 : 9 + n % 5] + ["x"] + texts[n][10 + n % 5 :] for n in range(40)
    ]
    clean = [words(5, n) + phrase + words(5, n) for n in range(2000, 2040)]
    docs = list(enumerate(map(" ".join, contaminated + clean)))
    input_dfs = documents(spark, docs), table(spark, items, ITEM_SCHEMA)
    report = build_contamination_report(*input_dfs)
    assert collect_sorted_rows(
        report, "doc_id", "contaminated", "item_ids"
    ) == find_contamination_brute_force(docs, items)
    assert report.filter("contaminated").count() == 40
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS", len(items))
    assert collect_sorted_rows(report) == collect_sorted_rows(
        build_contamination_report(*input_dfs)
    )


def test_matches_brute_force_on_sample_data(spark, larger_dir):
    docs = read_sample_rows(larger_dir, "documents", "doc_id", "text")
    expected = find_contamination_brute_force(
        docs, read_sample_rows(larger_dir, "benchmark", "item_id", "text")
    )
    report = queries.benchmark_contamination(spark, larger_dir)
    assert collect_sorted_rows(report, "doc_id", "contaminated", "item_ids") == expected
    assert any(contaminated for _, contaminated, _ in expected)


def test_edge_case_rows(spark, either_check):
    item = generate_text(20, 1)
    null_id_item = generate_text(20, 2)
    short_item = generate_text(7, 3)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, short_item),
        (4, None),
        (5, ""),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, short_item),
        (4, null_id_item),
        (5, f"{generate_text(150_000, 4)} {item}"),
        *[(6, item.upper().replace(" ", ",\n"))] * 2,
        (None, item),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    clean = (False, 0, [], None, None)
    assert collect_sorted_rows(build_contamination_report(docs, benchmark)) == [
        (None, True, 2, [1, 2], 0, 19),
        (1, *clean),
        (2, *clean),
        (3, *clean),
        (4, True, 0, [], 0, 19),
        (5, True, 2, [1, 2], 150_000, 150_019),
        *[(6, True, 2, [1, 2], 0, 19)] * 2,
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.filter("doc_id <= 3"))


def test_empty_tables(spark):
    rows = [(1, generate_text(20, 1))]
    assert build_contamination_report(
        documents(spark, []), table(spark, rows, ITEM_SCHEMA)
    ).isEmpty()
    assert (
        collect_sorted_rows(
            drop_contaminated(documents(spark, rows), table(spark, [], ITEM_SCHEMA))
        )
        == rows
    )
