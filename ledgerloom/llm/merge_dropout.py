"""SentencePiece BPE encoding with BPE-dropout (Provilkov et al., 2020).

A text starts as single characters. Each adjacent pair that forms a piece is a merge candidate in a
priority queue, ordered by highest score and then leftmost position. A popped candidate is either
permanently skipped or merged, which creates candidates with its new neighbours. Skipping is
deterministic: it depends only on a hash of the text's key, the position and the piece.

No merge can span two characters that are never adjacent in any piece. Splitting at these boundaries
gives short, independent *runs* with their own queues, which are processed in vectorised batches.
"""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# Upper bounds for bucketing runs by length. Longer runs are rare, and each uses its own heap.
RUN_LENGTHS = (1, 3, 4, 6, 8, 10, 12, 16, 24, 64)
SPACE_MARK = "▁"

# A candidate is bit-packed into an integer that sorts by priority: score rank, run offset, piece.
_PIECE_BITS, _PLACE_BITS = 24, 8
_NO_CANDIDATE = 2**63 - 1
_MERGED_SENTINEL = -1
_UINT64_MASK = 2**64 - 1
# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_STEP = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def is_skipped(key, position, piece, dropout: float):
    """Check whether dropout skips a merge candidate. Accepts uint64 arrays or Python integers."""
    state = key + (position << _PIECE_BITS | piece) * _STEP & _UINT64_MASK
    state = (state ^ state >> 30) * _MIX_1 & _UINT64_MASK
    state = (state ^ state >> 27) * _MIX_2 & _UINT64_MASK
    return state >> 32 < int(dropout * 2**32)


class BpeModel:
    """Encoder and decoder for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self._unknown = self.size
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(n).replace(SPACE_MARK, " "): n
            for n in range(self.size)
            if not any(is_special(n) for is_special in special_checks)
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{n:02X}>") for n in range(256)], np.int32
        )
        id_to_bytes = {n: bytes([byte]) for byte, n in enumerate(self._byte_ids)}
        id_to_bytes |= {n: piece.encode() for piece, n in vocab.items()}
        self._surfaces = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self.size + 1)]
        )

        code_point_to_id = {
            ord(piece): n for piece, n in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(
            max(code_point_to_id) + 2, self._unknown, np.int32
        )
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        bigrams = {
            pair
            for piece in vocab
            for pair in pairwise(piece)
            if vocab.keys() >= {*pair}
        }
        self._adjacent = pd.Index(
            [self._pair(vocab[left], vocab[right]) for left, right in bigrams]
        )

        scores = sorted({model.get_score(n) for n in vocab.values()}, reverse=True)
        ranks = {
            score: rank << _PIECE_BITS + _PLACE_BITS
            for rank, score in enumerate(scores)
        }
        self._merges = {
            self._pair(vocab[piece[:split]], vocab[piece[split:]]): ranks[
                model.get_score(n)
            ]
            | n
            for piece, n in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._merge_pairs = pd.Index(list(self._merges))
        self._merge_candidates = np.array([*self._merges.values(), _NO_CANDIDATE])

        sample = "  The unbelievable ﬁnding\tof 2024:  Ünïcode ①\n"
        if self.encode(pa.array([sample]), pa.array([0]), 0).to_pylist() != [
            model.encode(sample)
        ]:
            raise ValueError(
                f"{model_file} is not a lossless BPE model with byte fallback."
            )

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, using its 64-bit key as the dropout seed."""
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        joined = "".join(prefixed_texts)
        lengths = np.array([len(text) for text in prefixed_texts])
        text_starts = np.cumsum(lengths) - lengths
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        # The trailing unknown symbol (index -1) is the sentinel neighbour at both ends of each run.
        symbols = np.append(
            self._character_ids.take(code_points, mode="clip"), self._unknown
        )
        is_start = np.ones(len(symbols), bool)
        is_start[1:] = (
            self._adjacent.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_start[text_starts] = True

        boundaries = np.flatnonzero(is_start)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        runs = np.stack(
            [
                starts,
                sizes,
                starts - text_starts[text_indices],
                keys.to_numpy()[text_indices],
            ]
        )
        prev_index = np.arange(-1, len(symbols) - 1)
        next_index = np.arange(1, len(symbols) + 1)
        prev_index[starts] = next_index[starts + sizes - 1] = -1
        for prev_width, width in pairwise(RUN_LENGTHS):
            bucket = runs[:, (sizes > prev_width) & (sizes <= width)]
            self._merge_side_by_side(
                symbols, prev_index, next_index, bucket, width, dropout
            )
        for start, size, position, key in runs[:, sizes > RUN_LENGTHS[-1]].T.tolist():
            run = symbols[start : start + size]
            run[:] = self._merge_long_run(
                run.tolist(), position, key & _UINT64_MASK, dropout
            )
        return self._with_byte_fallback(joined, symbols, text_starts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, ignoring null, control and unknown ids."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self._unknown
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        pieces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(lookup_ids), mask=ids.is_null()
        )
        texts = pc.binary_join(pieces, b"")
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, 2**31), texts
        )

    def _pair(self, left, right):
        return left * (self.size + 1) + right

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        merge_indices = self._merge_pairs.get_indexer(self._pair(left, right).ravel())
        return (
            self._merge_candidates[merge_indices].reshape(left.shape)
            | offset << _PIECE_BITS
        )

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        prev_index: np.ndarray,
        next_index: np.ndarray,
        runs: np.ndarray,
        width: int,
        dropout: float,
    ) -> None:
        """Merge runs in place, popping one candidate per step from each queue (a matrix column)."""
        starts, _, positions, keys = runs
        offsets = np.arange(width)[:, None]
        left_indices = np.where(offsets < runs[1], starts + offsets, -1)
        queues = self._candidates(
            symbols[left_indices], symbols[np.roll(left_indices, -1, axis=0)], offsets
        )
        queues[-1] = _NO_CANDIDATE
        while (
            run := np.flatnonzero((best := queues.min(axis=0)) != _NO_CANDIDATE)
        ).size:
            best = best[run]
            offset = best >> _PIECE_BITS & (1 << _PLACE_BITS) - 1
            piece = best & (1 << _PIECE_BITS) - 1
            queues[offset, run] = _NO_CANDIDATE
            hash_inputs = (
                values.view(np.uint64)
                for values in (keys[run], positions[run] + offset, piece)
            )
            accepted = np.flatnonzero(~is_skipped(*hash_inputs, dropout))
            run, offset, piece = run[accepted], offset[accepted], piece[accepted]

            start = starts[run]
            left = start + offset
            right = next_index[left]
            predecessor = prev_index[left]
            successor = next_index[right]
            symbols[left], symbols[right] = piece, _MERGED_SENTINEL
            next_index[left], prev_index[successor] = successor, left
            queues[right - start, run] = _NO_CANDIDATE
            queues[offset, run] = self._candidates(piece, symbols[successor], offset)
            offset = np.where(predecessor < 0, width - 1, predecessor - start)
            queues[offset, run] = self._candidates(symbols[predecessor], piece, offset)

    def _merge_long_run(
        self, symbols: list[int], position: int, key: int, dropout: float
    ) -> list[int]:
        size = len(symbols)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))

        def get_candidate(left: int) -> tuple[int, int, int] | None:
            if (
                left < 0
                or symbols[left] == _MERGED_SENTINEL
                or next_index[left] == size
            ):
                return None
            merge = self._merges.get(
                self._pair(symbols[left], symbols[next_index[left]])
            )
            return merge and (
                merge >> _PIECE_BITS,
                left,
                merge & (1 << _PIECE_BITS) - 1,
            )

        heap = list(filter(None, map(get_candidate, range(size))))
        heapify(heap)
        while heap:
            _, left, piece = best = heappop(heap)
            if best == get_candidate(left) and not is_skipped(
                key, position + left, piece, dropout
            ):
                right = next_index[left]
                symbols[left], symbols[right] = piece, _MERGED_SENTINEL
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for candidate in filter(
                    None, (get_candidate(prev_index[left]), get_candidate(left))
                ):
                    heappush(heap, candidate)
        return symbols

    def _with_byte_fallback(
        self, joined: str, symbols: np.ndarray, text_starts: np.ndarray
    ) -> pa.ListArray:
        """Return each text's final piece ids, encoding unknown characters as UTF-8 byte pieces."""
        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        is_lead_byte = utf8_bytes & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte, dtype=np.int32) - 1
        symbol = symbols.astype(np.int32)[char_indices]
        output_indices = np.flatnonzero(
            (symbol == self._unknown) | is_lead_byte & (symbol != _MERGED_SENTINEL)
        )
        ids = np.where(
            symbol[output_indices] == self._unknown,
            self._byte_ids[utf8_bytes[output_indices]],
            symbol[output_indices],
        )
        offsets = np.append(
            np.searchsorted(char_indices[output_indices], text_starts),
            len(output_indices),
        )
        return pa.ListArray.from_arrays(offsets, ids)
