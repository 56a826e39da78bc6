import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_dedup, queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.overlap_bound import linkable_members
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def find_near_duplicates_brute_force(docs, threshold_pct):
    shingles = {}
    for doc_id, text in docs:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - 4, 1) if tokens else 0)
        shingles[doc_id] = {b" ".join(tokens[start : start + 5]) for start in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(
            sorted(shingles.items(), key=lambda item: len(item[1])), 2
        )
        if x
        and 100 * len(x) >= threshold_pct * len(y)
        and 100 * len(x & y) >= threshold_pct * (len(x) + len(y) - len(x & y))
    ]
    labels = find_connected_components(shingles, edges)
    return sorted((n, len(shingles[n]), labels[n], labels[n] == n) for n in shingles)


def edited(original, num_edits, rng):
    tokens = list(original)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return tokens


def test_matches_brute_force_on_sample_data(spark, larger_dir):
    expected = find_near_duplicates_brute_force(
        read_sample_rows(larger_dir, "documents", "doc_id", "text"), 85
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, larger_dir))
        == expected
    )


@pytest.mark.parametrize("stray_blocks", [0, 1000], ids=["bounded", "paired"])
def test_finds_all_duplicates_when_clusters_exceed_block_size(
    spark, either_plan, stray_blocks, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MAX_STRAY_BLOCKS", stray_blocks)
    rng, texts = random.Random(1), []
    for cluster in range(2):
        members = [words(120, cluster)]
        for _ in range(120):
            members.append(edited(rng.choice(members), rng.randint(0, 4), rng))
        texts += map(" ".join, members)
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, docs), MinHash(percent=85), block_docs=8
    )
    expected = find_near_duplicates_brute_force(docs, 85)
    assert collect_sorted_rows(result_df) == expected
    assert 40 < sum(is_kept for *_, is_kept in expected) < 200


def test_deduplicates_templated_pages_without_pairing_blocks(spark, monkeypatch):
    template = words(104, 0)
    # A page with 25 unique words just meets the threshold against the template and matches no other page.
    pages = [
        template + words(num_unique, 100 * num_unique + n)
        for num_unique in (25, 26, 40)
        for n in range(30)
    ]
    near_duplicates = [[*page, "again"] for page in pages[-10:]]
    docs = list(enumerate(map(" ".join, [*pages, *near_duplicates, template])))
    monkeypatch.setattr(
        near_dedup, "_visits", lambda _: pytest.fail("blocks were paired")
    )
    expected = find_near_duplicates_brute_force(docs, 80)
    assert (
        collect_sorted_rows(find_near_duplicates(documents(spark, docs), block_docs=4))
        == expected
    )
    assert sum(is_kept for *_, is_kept in expected) == 61


def test_overlap_bound_retains_both_endpoints_of_every_edge(spark):
    rng, shingles = random.Random(4), {}
    for doc in range(900):
        shared = rng.sample(
            range(100 * (doc // 3), 100 * (doc // 3) + 20), rng.randint(16, 20)
        )
        shingles[doc] = {*shared, *(-10 * doc - n for n in range(1, rng.randint(1, 6)))}
    members = [
        (doc // 3, doc, len(values), doc // 2) for doc, values in shingles.items()
    ]
    serialized = [
        (doc, np.array(sorted(values), np.int64).tobytes())
        for doc, values in shingles.items()
    ]
    candidates_df = linkable_members(
        table(spark, members, "bucket long, id long, n_shingles long, component long"),
        table(spark, serialized, "id long, shingles binary"),
        80,
    )
    endpoints = {
        endpoint
        for a, b in combinations(shingles, 2)
        if a // 3 == b // 3
        and a // 2 != b // 2
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
        for endpoint in (a, b)
    }
    candidate_ids = {doc for (doc,) in collect_sorted_rows(candidates_df, "id")}
    assert (
        len(endpoints) > 50
        and endpoints <= candidate_ids
        and len(candidate_ids) < len(shingles) / 2
    )


def test_similarity_threshold_is_exact(spark):
    a, b = words(104, 1), words(104, 2)
    docs = [(n, " ".join(tokens)) for n, tokens in enumerate([a, a[:89], b, b[:88]])]
    result_df = find_near_duplicates(documents(spark, docs), MinHash(percent=85))
    assert collect_sorted_rows(result_df) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "Two words"),
        (5, " two\vWORDS "),
        (6, "É"),
        (7, "é"),
        (8, "two words"),
        (9, long_text),
        (-1, f"{long_text} more"),
        (None, long_text),
        *[(10, "a " * 9)] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == [
        (None, 99_996, None, True),
        (-1, 99_997, -1, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 99_996, -1, False),
        *[(10, 1, 10, True)] * 2,
    ]
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (5, 9)")
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        expected_df
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash()
    pairs = [
        (tokens, tokens[:84]) for tokens in (words(104, seed) for seed in range(300))
    ]
    texts = pa.array(" ".join(tokens) for pair in pairs for tokens in pair)
    signatures = minhash.signatures(minhash.shingle_sets(texts))
    agreement = signatures[::2] == signatures[1::2]
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.sum(axis=1).min() >= minhash.min_agreement
    buckets = minhash.buckets(signatures)
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)


def test_connected_components_of_chain_star_and_random_graphs(spark, either_plan):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 600))]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        table(spark, [*edges, edges[0], (None, 7)], "a long, b long")
    )
    assert collect_sorted_rows(result_df) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )
