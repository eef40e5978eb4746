"""Pack tokenised documents into fixed-length sequences using minimum-slack bin packing.

Documents are tokenised once and split into pieces: full-length sequences plus a remainder. Only the
histogram of piece lengths is collected to the driver, and the resulting packing plan is broadcast.
The capacity bounds the size of both. Each piece's position is then derived from its rank among
pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from math import isqrt
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bin_slack import SlotRange, plan_slots
from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.runtime import (
    arrow_schema,
    to_record_batch,
    keep,
    with_arrow_columns,
)
from ledgerloom.llm.tokens import ID_BYTES, TokenEncoder, pack_ids

_PIECES_SCHEMA = (
    "id bigint, copy int, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# Approximate per-row sort overhead, measured in token ids.
_ROW_TOKENS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_slack: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by `end_id`, `doc_tokens` in total. A piece
    holds `length` tokens from `start`, stored in `ids` as little-endian 32-bit integers. It is
    placed at `offset` in sequence `sequence_id`; both are zero-based with no gaps. If whole pieces
    cannot fill a sequence to within `max_slack` tokens (default: 1/256 of the capacity), a piece is
    split to fill it. With `max_slack=capacity`, documents that fit in a sequence are never split.

    Null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are also packed.
    If ids are unique, the result is independent of partitioning.
    """
    max_slack = capacity // 256 if max_slack is None else max_slack
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "capacity must be positive, and max_slack must not be negative."
        )
    texts = docs.select(
        F.col(id_col).cast("bigint"), text_or_empty(text_col).cast("binary")
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize = partial(
        _tokenize, tokenizer_json, end_id, capacity, arrow_schema(_PIECES_SCHEMA)
    )
    # Half of each token id's bytes are zero; only a codec with entropy coding compresses them away.
    pieces = keep(texts.toDF("id", "text").mapInArrow(tokenize, _PIECES_SCHEMA), "zstd")

    histogram = dict(pieces.groupBy("length").count().collect())
    schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    plan = pa.Table.from_batches(
        [to_record_batch(plan_slots(histogram, capacity, max_slack), schema)]
    )
    slots = F.broadcast(docs.sparkSession.createDataFrame(plan))
    placed = _rank_pieces(pieces, histogram, capacity).join(slots, "length")
    placed = placed.filter("rank >= first_rank and rank < end_rank")
    index = "(rank - first_rank)"
    position = (
        f"position + {index} div per_window * stride + {index} % per_window * length"
    )
    packed = _split_at_sequence_boundaries(
        placed.withColumn("position", F.expr(position)), capacity
    )
    return packed.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096, id_col: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence, with its `input_ids` and its pieces' `doc_ids` and `lengths`.

    Each sequence is padded to `capacity` unless its length is a power of two.
    """

    def concat_and_pad(parts: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), "<i4")
        padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
        return np.pad(ids, (0, padding), constant_values=pad_id)

    piece = F.struct("offset", F.col(id_col).alias("id"), "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("parts")
    )
    sequences = with_arrow_columns(
        grouped,
        lambda part_lists: [
            [concat_and_pad(parts) for parts in part_lists.to_pylist()]
        ],
        "input_ids array<int>",
        F.col("parts.ids"),
    )
    metadata_cols = {"doc_ids": F.col("parts.id"), "lengths": F.col("parts.length")}
    return sequences.withColumns(metadata_cols).drop("parts")


def _tokenize(
    definition: str,
    end_id: int,
    capacity: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split documents into pieces. `copy` numbers duplicate ids within a batch."""
    with closing(TokenEncoder(definition)) as encoder:
        for batch in batches:
            pieces, occurrences = [], Counter()
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(text) + pack_ids([end_id])
                n_tokens = len(ids) // ID_BYTES
                occurrences[doc_id] += 1
                for start in range(0, n_tokens, capacity):
                    length = min(capacity, n_tokens - start)
                    part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    pieces.append(
                        (doc_id, occurrences[doc_id], start, length, n_tokens, part)
                    )
            yield to_record_batch(pieces, schema)


def compute_bucket_count(n_pieces: int, length: int) -> int:
    """Return the number of salt buckets to use when ranking pieces of a given length.

    One task sorts a bucket's pieces, including token ids, and another sorts just the bucket counts
    for that length. This count balances the two, so each grows with the square root of corpus size.
    """
    return isqrt(n_pieces * (1 + length // _ROW_TOKENS))


def _rank_pieces(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Assign zero-based ranks within each length, salting because lengths may be heavily skewed."""
    n_buckets = ", ".join(
        str(compute_bucket_count(histogram.get(n, 1), n)) for n in range(capacity + 1)
    )
    salt = F.pmod(
        F.xxhash64("id", "copy", "start"), F.expr(f"array({n_buckets})[int(length)]")
    )
    salted = pieces.withColumn("lane", salt)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    sizes = salted.groupBy("length", "lane").count()
    offsets = sizes.select(
        "length", "lane", (running_total - F.col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "id", "start", "doc_tokens", "ids"
    )
    ranked = salted.withColumn("rank", F.row_number().over(bucket_window) - 1)
    return ranked.join(offsets, ["length", "lane"]).withColumn(
        "rank", F.expr("earlier + rank")
    )


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    total, skipped = F.col("length"), F.col("skipped")
    available = capacity - F.col("position") % capacity
    splits = F.when(total > available, F.array(F.lit(0), available)).otherwise(
        F.array(F.lit(0))
    )
    length = F.when(skipped > 0, total - skipped).otherwise(F.least(total, available))
    first_byte = (skipped * ID_BYTES + 1).cast("int")
    n_bytes = (length * ID_BYTES).cast("int")
    return pieces.withColumn("skipped", F.explode(splits)).select(
        "id",
        (F.col("start") + skipped).alias("start"),
        length.alias("length"),
        F.substring("ids", first_byte, n_bytes).alias("ids"),
        "doc_tokens",
        F.expr(f"(position + skipped) div {capacity}").alias("sequence_id"),
        ((F.col("position") + skipped) % capacity).alias("offset"),
    )
