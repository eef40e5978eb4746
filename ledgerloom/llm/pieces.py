"""SentencePiece encoding with seeded BPE dropout, and decoding.

Dropout exposes a model to multiple segmentations of the same word. Use a different seed for each
epoch; a given seed produces the same ids regardless of partitioning or task retries.
Neither encoding nor decoding shuffles, and the model file is only needed on the driver.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import document_key
from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.merge_dropout import BpeModel
from ledgerloom.llm.runtime import iter_chunks, with_arrow_columns


def encode_pieces(
    docs: DataFrame,
    model: BpeModel,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text into a `piece_ids` column, skipping each merge with probability `dropout`.

    Dropout is determined by the seed, id and text, so the same text under different ids is
    segmented differently, while duplicate rows match. Null text gives null and empty text an empty
    array. Without dropout the ids match SentencePiece, except that U+2581, which SentencePiece
    treats as a space, is encoded as bytes. This makes every round trip lossless.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1.")

    def encode(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        return [
            pa.concat_arrays(
                [model.encode(*chunk, dropout) for chunk in iter_chunks(texts, keys)]
            )
        ]

    key = F.xxhash64(F.lit(seed).cast("bigint"), *document_key(id_col, text_col))
    encoded = with_arrow_columns(
        docs, encode, "piece_ids array<int>", text_or_empty(text_col), key
    )
    return encoded.withColumn(
        "piece_ids", F.when(F.col(text_col).isNotNull(), F.col("piece_ids"))
    )


def decode_pieces(
    df: DataFrame, model: BpeModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a `decoded` text column, which is null for a null array.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = F.col(ids_col).cast("array<int>")
    decoded = with_arrow_columns(
        df, lambda batch: [model.decode(batch)], "decoded binary", ids
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
