"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

Spark tokenizes and splits the documents and counts the pieces of each length. ``bin_packing`` plans
the whole corpus from that histogram, which has at most ``capacity`` rows. Spark then ranks the
pieces within each length, and the rank determines each piece's slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.bin_packing import Pattern, plan_bins
from tallyhouse.llm.frames import (
    broadcast_if_small,
    null_to_empty,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.llm.tasks import map_texts
from tallyhouse.llm.tokenizer import ByteBpe
from tallyhouse.session import create_local_dataframe, get_parallelism
from tallyhouse.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 2048

_SLOTS_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, "
    "per_sequence long, first_sequence long, first_offset long"
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece with the document id, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``eos_token_id``. Only documents that exceed
    ``capacity`` are split, and only their first piece may be shorter than ``capacity``. ``ids``
    holds little-endian unsigned 32-bit integers. A null or empty text yields just ``eos_token_id``.
    Every row is a separate document, including duplicates and null ids. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(chunk: pa.RecordBatch) -> dict:
        pieces = []
        for row_index, text in enumerate(chunk["text"].to_pylist()):
            token_ids = np.append(
                broadcast_tokenizer.value.encode(text), eos_token_id
            ).astype("<u4")
            ends = range(
                (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
            )
            for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
                pieces.append(
                    (
                        row_index,
                        piece_index,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        row_indices, *columns = map(list, zip(*pieces, strict=True))
        names = ("piece", "start", "length", "ids")
        return {
            "id": chunk["id"].take(row_indices),
            **dict(zip(names, columns, strict=True)),
        }

    texts = docs.select(
        col(id_col).cast("long").alias("id"), null_to_empty(text_col).alias("text")
    )
    schema = "id long, piece int, start long, length long, ids binary"
    return map_texts(texts, tokenize_and_split, schema).withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Rows need a ``length`` from 1 to ``capacity``; other columns pass through, unless they have one
    of the two new names. Ties between pieces of equal length are broken by content, so retries are
    deterministic. Duplicate rows each get a slot, and empty input returns an empty DataFrame.
    """
    materialized = materialize(pieces)
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    plan = plan_bins(
        {length or 0: count for length, count in histogram.items()}, capacity
    )
    slots = create_local_dataframe(
        pieces.sparkSession, _iter_slots(plan), StructType.fromDDL(_SLOTS_SCHEMA)
    )

    rank, length = col("rank"), col("length")
    in_range = (rank >= col("first_rank")) & (rank < col("end_rank"))
    ranked = _rank_within_length(
        wrap_rows(materialized, length=length.cast("long")), histogram
    )
    assigned = ranked.join(broadcast(slots), (length == col("slot_length")) & in_range)
    relative_rank = rank - col("first_rank")
    return unwrap_rows(
        assigned,
        sequence_id=col("first_sequence")
        + call_function("div", relative_rank, col("per_sequence")),
        offset=col("first_offset") + relative_rank % col("per_sequence") * length,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids``, returning ``sequence_id``, ``length`` and ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), token_ids.alias("ids")
    )


def _iter_slots(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += n_sequences


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    rows_per_salt = (
        sum(histogram.values()) // (4 * get_parallelism(rows.sparkSession)) + 1
    )
    salt_counts = [
        (length, count // rows_per_salt + 1) for length, count in histogram.items()
    ]
    salt_lookup = create_local_dataframe(
        rows.sparkSession, salt_counts, StructType.fromDDL("length long, slices long")
    )
    salted = rows.join(broadcast(salt_lookup), "length").withColumn(
        "salt", pmod(xxhash64("row"), "slices")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = materialize(
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - col("count")).alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row")
    )
    return salted.join(broadcast_if_small(rank_offsets), ["length", "salt"]).withColumn(
        "rank", col("before") + row_number - 1
    )
