from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries, tokens
from ledgerloom.llm.bin_slack import find_best_fill, generate_packing_patterns
from ledgerloom.llm.packing import (
    assemble_sequences,
    compute_bucket_count,
    pack_documents,
)
from ledgerloom.llm.tokens import TokenEncoder, pack_ids
from tests.llm.corpus import documents, run_sql, with_clashing_columns
from tests.support import rows_of

FRAGMENTS = [*"aZÉßÿíàµİΣ×7.,'!- \n\x1c\xa0́", "'s", "The", "<|endoftext|>", "😀"]
FRAGMENTS += [*"<|>=_@", "endoftext", "'S"]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(path) -> list[tuple[TokenEncoder, Tokenizer]]:
    files = path, queries.get_tokenizer_path("byte_bpe_50k.json")
    return [
        (TokenEncoder(Path(file).read_text()), Tokenizer.from_file(file))
        for file in files
    ]


def token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count per sequence, asserting that IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        assert [p.offset for p in sequence] == [
            0,
            *accumulate(p.length for p in sequence),
        ][:-1]
    return [sum(piece.length for piece in sequence) for sequence in sequences.values()]


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_cached_word_encoding_matches_full_text_tokenization(encoders, text):
    for encoder, tokenizer in encoders:
        assert encoder.encode(text.encode()) == pack_ids(token_ids(tokenizer, text))


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    (encoder, tokenizer), text = (
        encoders[0],
        "One, two. Three four! five Six one, TWO. " * 5,
    )
    assert encoder.encode(text.encode()) == pack_ids(token_ids(tokenizer, text))
    assert len(encoder._word_ids) <= 3


@pytest.mark.parametrize("seed", range(30))
def test_best_fill_matches_brute_force(seed):
    rng = Random(seed)
    counts = {length: rng.randrange(7) for length in rng.sample(range(5, 60), 4)}
    capacity = rng.randrange(150)
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    best_fill = find_best_fill(capacity, sorted(counts, reverse=True), counts)
    assert best_fill <= Counter(counts)
    assert sum(best_fill.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_packing_plan_size_is_bounded_for_large_piece_counts():
    rng = Random(1)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 257)}
    plan = list(generate_packing_patterns(histogram, 256))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 256
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) <= 256 * 10


@pytest.mark.parametrize("length", [1, 300, 4096])
def test_bucket_size_is_bounded_for_billion_equal_length_pieces(length):
    num_buckets = compute_bucket_count(10**9, length)
    assert (
        num_buckets < 10**6
        and 10**9 // num_buckets * len(pack_ids([0] * length)) < 50 * 10**6
    )


def test_query_packs_every_token_once_with_little_padding(spark, data_root, encoders):
    pieces = (
        queries.packed_pieces(spark, str(data_root / "sf0.01"))
        .orderBy("start")
        .collect()
    )
    for doc in run_sql(data_root / "sf0.01", "from documents"):
        ids = [*token_ids(encoders[0][1], doc["text"]), 2]
        start = 0
        for piece in (piece for piece in pieces if piece[0] == doc["doc_id"]):
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == crc32(pack_ids(ids[start : start + piece.length]))
            start += piece.length
        assert start == len(ids)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096 and sum(lengths) > 4096 * (len(lengths) - 2)


def test_splits_documents_only_when_max_slack_is_exceeded(spark, path):
    docs_df = documents(spark, [(doc_id, "the " * 8) for doc_id in range(32)])
    split = pack_documents(docs_df.coalesce(1), path, 2, capacity=16).collect()
    unsplit = pack_documents(
        docs_df.coalesce(1), path, 2, capacity=16, max_slack=16
    ).collect()
    assert (
        sequence_lengths(split) == [16] * 18 and sequence_lengths(unsplit) == [9] * 32
    )
    assert sorted(split) == sorted(
        pack_documents(docs_df.repartition(3), path, 2, 16).collect()
    )


def test_packs_and_assembles_all_edge_case_rows(spark, path, encoders):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 200_000),
    ]
    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, rows)), path, 2, capacity=64
    )
    sequences = assemble_sequences(pieces_df, pad_id=-1, capacity=64).collect()
    token_counts = Counter(
        token for row in sequences for token in row.input_ids if token >= 0
    )
    assert token_counts == Counter(
        token for _, text in rows for token in [*token_ids(encoders[0][1], text), 2]
    )
    assert {len(row.input_ids) for row in sequences} == {64}
    assert sum(sequence_lengths(pieces_df.collect())) == token_counts.total()


def test_power_of_two_length_is_not_padded_and_empty_input_has_no_pieces(spark, path):
    pieces_df = pack_documents(
        documents(spark, [(1, None), (2, None)]), path, 2, capacity=16
    )
    assert rows_of(assemble_sequences(pieces_df, 0, 16)) == [
        (0, [2, 2], [1, 2], [1, 1])
    ]
    assert pack_documents(documents(spark, []), path, 2).collect() == []
