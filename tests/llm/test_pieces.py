import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import queries
from ledgerloom.llm.merge_dropout import BpeModel, is_skipped
from ledgerloom.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    documents,
    run_sql,
    with_clashing_columns,
)
from tests.support import rows_of

FRAGMENTS = [
    "the",
    "ing",
    " ",
    "   ",
    "\n",
    "é",
    "😀",
    "中",
    "7",
    "=" * 40,
    "a" * 70,
    "<s>",
    "\x00",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def model():
    return BpeModel(queries.get_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )


def brute_force(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode with BPE-dropout, rescanning the text for the best non-skipped merge at each step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = [
            (-processor.get_score(piece_id), i)
            for i, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right))
            > processor.piece_to_id("<0xFF>")
            and not is_skipped(key % 2**64, position, piece_id, dropout)
        ]
        if not candidates:
            break
        _, i = min(candidates)
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    symbol_pieces = [
        (
            [symbol]
            if processor.piece_to_id(symbol)
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
        for _, symbol in symbols
    ]
    return [
        processor.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces
    ]


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(TEXTS, st.integers(-(2**63), 2**63 - 1), st.sampled_from([0, 0.1, 0.5, 1]))
def test_dropout_matches_brute_force(model, library, texts, key, dropout):
    ids = model.encode(pa.array(texts), pa.array([key] * len(texts)), dropout)
    assert ids.to_pylist() == [
        brute_force(library, text, key, dropout) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("▁ a"))
def test_arbitrary_text_round_trips(model, text):
    ids = model.encode(pa.array([text]), pa.array([1]), 0.3)
    assert model.decode(ids).to_pylist() == [text.encode()]


def test_ids_match_sentencepiece_without_dropout(model, library, data_root):
    texts = [doc["text"] for doc in run_sql(data_root / "sf0.001", "from documents")]
    ids = model.encode(pa.array(texts), pa.array([0] * len(texts)), 0)
    assert ids.to_pylist() == library.encode(texts)


def test_merges_are_skipped_at_dropout_rate():
    samples = [is_skipped(5, position, 300, 0.1) for position in range(20_000)]
    assert sum(samples) / len(samples) == pytest.approx(0.1, abs=0.01)


def test_edge_case_rows_round_trip(spark, model, library):
    sentence = "An unremarkable sentence about nothing in particular. " * 5
    texts = [None, "", " ", "a▁b", "ab" * 100_000, sentence * 5000]
    rows = [
        *enumerate(texts),
        (7, sentence),
        (7, sentence),
        (8, sentence),
        (None, sentence),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert [(row.doc_id, row.decoded) for row in result] == rows
    assert [row.piece_ids for row in result[:2]] == [None, []]
    assert result[6].piece_ids == result[7].piece_ids != result[8].piece_ids
    assert library.decode(result[8].piece_ids) == sentence
    assert_clashing_columns_unchanged(result)


def test_segmentation_depends_on_seed_not_partitioning(spark, model):
    docs_df = documents(
        spark, [(doc_id, "segmentation variety " * 20) for doc_id in range(9)]
    )
    baseline = rows_of(encode_pieces(docs_df.coalesce(1), model, seed=1))
    assert baseline == rows_of(encode_pieces(docs_df.repartition(3), model, seed=1))
    assert baseline != rows_of(encode_pieces(docs_df.coalesce(1), model, seed=2))


def test_handles_invalid_ids_and_empty_input(spark, model, library):
    ids = [
        1,
        *library.encode("fine"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    invalid_df = spark.createDataFrame([(ids,)], "piece_ids array<int>")
    assert rows_of(decode_pieces(invalid_df, model), "decoded") == [("fine�",)]
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_query_is_lossless(spark, data_root):
    result = queries.dropout_pieces(spark, str(data_root / "sf0.001"))
    assert set(rows_of(result, "is_lossless")) == {(True,)}
