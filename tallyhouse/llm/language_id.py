"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. The model is a matrix of log-probabilities, one
per language and hash bucket. Its size doesn't depend on the corpus, so it is broadcast, and each
task multiplies it by the sparse n-gram counts of a batch of texts.

The posterior probability only ranks the known languages and is near 1 even for an unknown script.
Each text therefore also gets a familiarity score: the mean log-likelihood ratio of its n-grams
under the best-fitting language versus a uniform baseline. Prose in a known language scores about
5, and an unknown script about -3 or less.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from tallyhouse.llm.frames import unwrap_rows, wrap_rows
from tallyhouse.llm.tasks import map_batches, ship_library, iter_text_chunks
from tallyhouse.schemas import DOUBLE, TEXT, schema

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 18
SMOOTHING = 0.1
MIN_SCORE = 0.5

# Slightly below the uniform baseline, to allow short texts that are mostly numbers and names.
MIN_FAMILIARITY = -1.0

# Bounds the size of the collected and broadcast model, at 1 MiB per language.
MAX_LANGUAGES = 256

_NUM_BUCKETS = 2**BUCKET_BITS
# An extra column in the count matrix stores the document count. In the model it is all zeros and
# serves as the bucket for n-grams that would extend past the end of a text.
_RESERVED_BUCKET = _NUM_BUCKETS
_WINDOW_CHARS = 2**16
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = schema(lang_pred=TEXT, score=DOUBLE, familiarity=DOUBLE)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted ``languages``, their log priors, and per-bucket log-likelihood ratios to uniform."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def predict(
        self, texts: Sequence[str | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the most likely language, its probability and the familiarity for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, familiarity = np.zeros((2, len(texts)))
        valid_indices = [i for i, text in enumerate(texts) if _has_letter(text)]
        if valid_indices and self.languages:
            # Each character is counted once per n-gram order, so divide by the number of orders.
            log_ratios = self._evidence([texts[i] for i in valid_indices]) / MAX_ORDER
            log_joint = log_ratios + self.log_prior
            labels[valid_indices] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[valid_indices] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            familiarity[valid_indices] = log_ratios.max(axis=1) / [
                len(texts[i]) + 2 for i in valid_indices
            ]
        return labels, scores, familiarity

    def _evidence(self, texts: list[str]) -> np.ndarray:
        sums = np.zeros((len(texts), len(self.languages)))
        for rows, row_starts, buckets in count_hashed_ngrams(texts):
            for lang_index, weights in enumerate(self.log_likelihood):
                char_scores = weights.take(buckets).sum(axis=0)
                sums[rows, lang_index] += np.add.reduceat(
                    char_scores, row_starts, dtype=np.float64
                )
        return sums


def train_language_model(
    training_df: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model on the full text of every row with a language label and at least one letter.

    Duplicate rows are counted separately. If no rows qualify, the model has no languages.
    """
    examples = training_df.select(
        col(lang_col).alias("lang"), col(text_col).alias("text")
    )
    examples = examples.filter(col("lang").isNotNull())
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} names more than {MAX_LANGUAGES} languages")
    sparse_counts = (
        map_batches(examples, _count_partition, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "n")).alias("cells"))
        .toArrow()
        .sort_by("lang")
    )
    counts = np.zeros((len(sparse_counts), _NUM_BUCKETS + 1))
    for lang_index, cells in enumerate(sparse_counts["cells"]):
        counts[lang_index, cells.values.field("bucket")] = cells.values.field("n")
    doc_counts = counts[:, _RESERVED_BUCKET]
    smoothed = counts[:, :_NUM_BUCKETS] + SMOOTHING
    log_likelihood = np.zeros(counts.shape, np.float32)
    log_likelihood[:, :_NUM_BUCKETS] = np.log(
        _NUM_BUCKETS * smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    # Penalize unseen buckets equally, so they don't favour the language with the least text.
    unseen = ~counts.any(axis=0)
    log_likelihood[:, unseen] = log_likelihood[:, unseen].min(axis=0, initial=0)
    languages = tuple(sparse_counts["lang"].to_pylist())
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihood
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the text's ``familiarity`` to each row.

    Predictions use the full text and no other columns. Texts that are null or have no letters get
    ``und`` and zeros, as do all texts if the model has no languages. Ties are broken
    alphabetically. Duplicate rows are preserved, and existing columns with the three output names
    are replaced. Empty input returns an empty DataFrame.
    """
    scored_df = wrap_rows(
        docs, guess=_predict_language(docs.sparkSession, model, text_col)
    )
    return unwrap_rows(
        scored_df, **{name: col("guess")[name] for name in _PREDICTION_SCHEMA.names}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return the unmodified rows classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model. Texts below ``min_familiarity``, such as
    those in an unknown script, are dropped. Texts that are null or have no letters are always
    dropped. If the model has no languages and ``languages`` is None, all other texts are kept.
    """
    if languages is None and not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    allowed_languages = [
        name for name in model.languages if languages is None or name in languages
    ]
    scored_df = wrap_rows(
        docs, guess=_predict_language(docs.sparkSession, model, text_col)
    )
    is_confident = (col("guess.score") >= min_score) & (
        col("guess.familiarity") >= min_familiarity
    )
    return unwrap_rows(
        scored_df.filter(col("guess.lang_pred").isin(allowed_languages) & is_confident)
    )


def count_hashed_ngrams(
    texts: Sequence[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield sparse n-gram counts of lowercased, space-padded texts, one window at a time.

    Each item holds the slice of texts overlapping the window, their start offsets in it, and the
    hash bucket for each n-gram order and character position. Working memory scales with the window
    size, not the text length.
    """
    padded = [f" {text.lower()} " for text in texts]
    end_offsets = np.cumsum([len(text) for text in padded], dtype=np.int64)
    joined = "".join(padded)
    for start in range(0, len(joined), _WINDOW_CHARS):
        size = min(_WINDOW_CHARS, len(joined) - start)
        window = joined[start : start + size + MAX_ORDER].ljust(size + MAX_ORDER)
        chars = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        first, last = np.searchsorted(
            end_offsets, [start, start + size - 1], side="right"
        )
        local_ends = end_offsets[first : last + 1] - start

        buckets = np.empty((MAX_ORDER, size), np.intp)
        hashes = np.zeros(size, np.uint32)
        for offset in range(MAX_ORDER):
            hashes = (hashes + chars[offset : offset + size] + 1) * _GOLDEN_RATIO
            buckets[offset] = hashes >> (32 - BUCKET_BITS)
        for offset in range(1, MAX_ORDER):
            invalid_starts = local_ends - offset
            buckets[
                offset:, invalid_starts[(invalid_starts >= 0) & (invalid_starts < size)]
            ] = _RESERVED_BUCKET
        yield slice(first, last + 1), np.append(0, local_ends[:-1]), buckets


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
    doc_counts = Counter()
    for chunk in iter_text_chunks(batches):
        texts_by_language = defaultdict(list)
        for row in chunk.to_pylist():
            if _has_letter(row["text"]):
                texts_by_language[row["lang"]].append(row["text"])
        for language, texts in texts_by_language.items():
            doc_counts[language] += len(texts)
            for _, _, buckets in count_hashed_ngrams(texts):
                np.add.at(counts[language], buckets.ravel(), 1)
    for language, row in counts.items():
        row[_RESERVED_BUCKET] = doc_counts[language]
        nonzero_buckets = np.flatnonzero(row)
        yield {
            "lang": pa.repeat(language, len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "n": row[nonzero_buckets],
        }


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        predictions = [
            broadcast_model.value.predict(chunk["text"].to_pylist()) for chunk in chunks
        ]
        labels, *score_arrays = map(np.concatenate, zip(*predictions, strict=True))
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), *score_arrays], _PREDICTION_SCHEMA.names
        )

    return predict_udf(text_col)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))
