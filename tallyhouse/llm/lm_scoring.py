"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target model is trained on the in-domain documents, and a background model on the whole corpus.
Both use the same vocabulary, order and smoothing, and the background counts are scaled to the size
of the target. Scoring is leave-one-out: a document's own counts are subtracted from both models.

No word or n-gram is pruned, so the models grow with the corpus and stay distributed. Each block of
documents pre-aggregates its n-gram counts and sends them to the owning shards, which sum them and
return the totals. Each n-gram is therefore shuffled once per block, regardless of its frequency.

Words and n-grams are identified by 64-bit hashes. With n distinct values, each collides with
another (and shares its counts) with a probability of about n / 2**64.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.frames import broadcast_if_small
from tallyhouse.llm.tasks import (
    arrow_schema,
    map_groups,
    map_texts,
    find_run_starts,
    split_words,
)
from tallyhouse.session import MAX_SHUFFLE_PARTITIONS, get_parallelism
from tallyhouse.sources.scratch import materialize

NGRAM_ORDER = 2
PRIOR_WEIGHT = 1000.0
BLOCK_TOKENS = 2**20

# The document boundary token is the empty word, which never occurs in a text.
_BOUNDARY_HASH = np.uint64(xxh3_64_intdigest(b""))

_SCORES_SCHEMA = "id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = NGRAM_ORDER,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's id, ``in_target``, ``n_tokens``, both losses and their difference ``score``.

    Losses are in bits per token; a lower score means closer to the target. Tokens are the lowercased
    words of the full text plus an end token. The vocabulary contains every word in the corpus,
    regardless of frequency or length, the end token and an unknown-word token. Each order is
    smoothed towards the next lower one with a prior of ``PRIOR_WEIGHT`` tokens, and unigrams use
    add-one smoothing.

    A null or empty text has only the end token. Duplicate rows count as separate documents. A row
    with a null id is never in the target; null, duplicate and unknown ``target_ids`` are ignored.
    If the target is empty, all scores are 0. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if not 1 <= order <= 4:
        raise ValueError("order must be 1 to 4")
    doc_id = col(id_col).cast("long").alias("id")
    texts = docs.select(doc_id, col(text_col).alias("text"))
    n_distinct_words, n_tokens = corpus_size(texts)
    n_blocks = max(
        math.ceil(n_tokens / block_tokens), get_parallelism(docs.sparkSession)
    )
    n_partitions = min(n_blocks, MAX_SHUFFLE_PARTITIONS)

    targets = materialize(
        target_ids.select(doc_id, lit(True).alias("in_target")).distinct()
    )
    blocks = (
        map_texts(texts, _encode, "id long, tokens binary")
        .join(broadcast_if_small(targets), "id", "left")
        .fillna(False, "in_target")
        .withColumn("block", pmod(xxhash64("id", "tokens"), lit(n_blocks)).cast("int"))
        .repartitionById(n_partitions, "block")
    )
    count_ngrams = partial(_count_block, order=order, shards=n_blocks)
    requests = map_groups(
        blocks, ["block"], count_ngrams, "block int, shard int, counts binary"
    )
    shards = requests.repartitionById(n_partitions, "shard")
    totals = map_groups(
        shards, ["shard"], _sum_shard_counts, "block int, shard int, totals binary"
    )
    responses = totals.repartitionById(n_partitions, "block")

    output_schema = arrow_schema(_SCORES_SCHEMA)
    vocab_size = n_distinct_words + 2

    def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return pa.table(
            _score_block(block, block_responses, order, n_blocks, vocab_size),
            output_schema,
        )

    scored = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    difference = col("target_loss") - col("background_loss")
    return scored.withColumn("score", difference).withColumnRenamed("id", id_col)


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the distinct word count and total token count of the ``text`` column."""

    def summarize_chunk(chunk: pa.RecordBatch) -> dict:
        word_hashes, codes, _ = _hash_words(chunk["text"])
        return {"words": [word_hashes.view(np.int64)], "n": [len(codes) + len(chunk)]}

    chunks = map_texts(
        texts.select("text"), summarize_chunk, "words array<long>, n long"
    )
    exploded = chunks.select("n", posexplode_outer("words").alias("place", "word"))
    chunk_token_count = when(zeroifnull("place") == 0, col("n"))
    n_distinct_words, n_tokens = exploded.agg(
        count_distinct("word"), F.sum(chunk_token_count)
    ).first()
    return n_distinct_words, n_tokens or 0


class _Block:
    """The concatenated tokens of a block of documents, and their distinct n-grams from order 0 up."""

    def __init__(self, docs: pa.Table):
        self.sizes = pc.binary_length(docs["tokens"]).to_numpy().astype(np.int64) // 8
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.tokens = np.frombuffer(b"".join(docs["tokens"].to_pylist()), np.uint64)
        self.doc = np.repeat(np.arange(len(docs), dtype=np.int32), self.sizes)
        self.in_target = np.repeat(docs["in_target"].to_numpy(), self.sizes)

    def sorted_ngrams(
        self, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each order's n-gram end positions sorted by key, the run starts and the run keys."""
        positions = np.arange(len(self.tokens))
        keys = np.zeros(len(self.tokens), np.uint64)
        yield positions, positions[:1], keys[:1]
        shifted_tokens = self.tokens
        for _ in range(order):
            keys = _mix(keys + shifted_tokens)
            # A stable sort keeps each document's positions contiguous within a run.
            positions = np.argsort(keys, kind="stable")
            run_starts = find_run_starts(keys[positions])
            yield positions, run_starts, keys[positions[run_starts]]
            shifted_tokens = np.roll(shifted_tokens, 1)
            shifted_tokens[self.starts] = _BOUNDARY_HASH

    def counts_elsewhere(
        self, positions: np.ndarray, run_starts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return each position's target and corpus n-gram counts, excluding its own document."""
        ngram_ids = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(positions))
        )
        doc_run_starts = find_run_starts(
            ngram_ids * len(self.sizes) + self.doc[positions]
        )
        doc_run_lengths = np.diff(doc_run_starts, append=len(positions))
        in_doc_counts = np.empty_like(ngram_ids)
        token_ngrams = np.empty_like(ngram_ids)
        in_doc_counts[positions], token_ngrams[positions] = (
            np.repeat(doc_run_lengths, doc_run_lengths),
            ngram_ids,
        )
        return np.stack(
            [
                totals[0][token_ngrams] - in_doc_counts * self.in_target,
                totals[1][token_ngrams] - in_doc_counts,
            ]
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and each text's word count."""
    words, word_counts = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes, encoded.indices.to_numpy(), word_counts


def _encode(chunk: pa.RecordBatch) -> dict:
    hashes, codes, word_counts = _hash_words(chunk["text"])
    tokens = np.insert(hashes[codes], np.cumsum(word_counts), _BOUNDARY_HASH)
    bounds = pairwise([0, *np.cumsum(word_counts + 1)])
    return {
        "id": chunk["id"],
        "tokens": [tokens[start:end].tobytes() for start, end in bounds],
    }


def _count_block(docs: pa.Table, order: int, shards: int) -> dict:
    block = _Block(docs)
    keys = []
    target_counts = []
    corpus_counts = []
    for positions, run_starts, distinct_keys in block.sorted_ngrams(order):
        keys.append(distinct_keys)
        target_counts.append(
            np.add.reduceat(block.in_target[positions], run_starts, dtype=np.uint64)
        )
        corpus_counts.append(
            np.diff(run_starts, append=len(positions)).astype(np.uint64)
        )
    table = np.stack(
        [np.concatenate(column) for column in (keys, target_counts, corpus_counts)]
    )

    sort_indices, shard_ids = _assign_shards(table[0], shards)
    shard_starts = find_run_starts(shard_ids)
    payloads = np.split(table[:, sort_indices], shard_starts[1:], axis=1)
    for payload in payloads:
        payload[0, 1:] = np.diff(payload[0])
    return {
        "block": pa.repeat(docs["block"][0], len(payloads)),
        "shard": shard_ids[shard_starts],
        "counts": list(map(_pack, payloads)),
    }


def _sum_shard_counts(requests: pa.Table) -> dict:
    payloads = [_unpack(packed, 3) for packed in requests["counts"].to_pylist()]
    keys = np.concatenate([np.cumsum(payload[0]) for payload in payloads])
    _, ngram_ids = np.unique(keys, return_inverse=True)
    counts = np.concatenate([payload[1:] for payload in payloads], axis=1)
    totals = np.stack(
        [np.bincount(ngram_ids, weights)[ngram_ids] for weights in counts]
    ).astype(np.uint64)
    responses = np.split(
        totals, np.cumsum([payload.shape[1] for payload in payloads])[:-1], axis=1
    )
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "totals": list(map(_pack, responses)),
    }


def _score_block(
    docs: pa.Table, responses: pa.Table, order: int, shards: int, vocab_size: int
) -> dict:
    block = _Block(docs)
    positions, run_starts, keys = zip(*block.sorted_ngrams(order), strict=True)
    sort_indices, _ = _assign_shards(np.concatenate(keys), shards)
    shard_totals = [
        _unpack(packed, 2)
        for packed in responses.sort_by("shard")["totals"].to_pylist()
    ]
    totals = np.empty((2, len(sort_indices)))
    totals[:, sort_indices] = np.concatenate(shard_totals, axis=1)
    totals_by_order = np.split(totals, np.cumsum(list(map(len, keys)))[:-1], axis=1)
    counts = map(block.counts_elsewhere, positions, run_starts, totals_by_order)

    context_count = next(counts)
    scale = context_count[0] / np.maximum(context_count, 1)
    probability = 1 / vocab_size
    prior_weight = vocab_size
    doc_counts = None
    for count in counts:
        probability = (scale * count + prior_weight * probability) / (
            scale * context_count + prior_weight
        )
        if doc_counts is None:
            doc_counts = count[:, block.starts + block.sizes - 1]
        # The n-gram ending at the previous position is the context for the next order.
        context_count = np.roll(count, 1, axis=1)
        prior_weight = PRIOR_WEIGHT
        context_count[:, block.starts] = doc_counts

    target_loss, background_loss = (
        -np.add.reduceat(np.log2(probability), block.starts, axis=1) / block.sizes
    )
    return {
        "id": docs["id"],
        "in_target": docs["in_target"],
        "n_tokens": block.sizes,
        "target_loss": target_loss,
        "background_loss": background_loss,
    }


def _assign_shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition ``keys``, returning their sort indices and the shard of each sorted key."""
    sort_indices = np.argsort(keys, kind="stable")
    return sort_indices, ((keys[sort_indices] >> 32) * np.uint64(shards) >> 32).astype(
        np.int32
    )


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _pack(table: np.ndarray) -> bytes:
    """Compress 64-bit integers, splitting them into byte planes so small values compress well."""
    planes = np.ascontiguousarray(table).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def _unpack(packed: bytes, n_rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view(np.uint64).reshape(n_rows, -1)
