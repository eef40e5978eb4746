"""Document fingerprints as Merkle trees (Merkle, 1987) over paragraphs and sections.

Paragraphs are newline-delimited. A section ends after a blank paragraph, before a Markdown heading,
or at a boundary selected by the paragraph digest. Because boundaries are content-defined, an
insertion changes its own section without shifting all later ones. Equal root hashes imply equal
texts, and two trees can be diffed without the source texts. Sentence checksums form the leaves
and locate edits within long paragraphs.
"""

from collections.abc import Sequence
from hashlib import sha256
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.runtime import unique_column_name, with_arrow_columns
from ledgerloom.operators.keyed import first_per_key

# Average number of paragraphs per section in a text without blank lines or headings.
SECTION_PARAGRAPHS = 8
SENTENCE_ENDS = (". ", "? ", "! ")
# Per-level hash prefixes (domain separation) stop a text from colliding with a list of digests.
_PARAGRAPH = b"\x00"
_SECTION = b"\x01"
_ROOT = b"\x02"

# Each level stores its nodes in text order, as a 64-bit digest and a length that includes the
# trailing space or newline. A node's children are the next level's nodes within its range.
LEVELS = ("sections", "paragraphs", "sentences")
_NODES_TYPE = "array<struct<digest bigint, length int>>"
TREE_TYPE = (
    f"struct<root string, {', '.join(f'{level} {_NODES_TYPE}' for level in LEVELS)}>"
)
_SPANS_TYPE = "array<struct<start int, end int>>"


def with_merkle_tree(
    docs: DataFrame, text_col: str = "text", tree_col: str = "tree"
) -> DataFrame:
    """Add a column with each text's Merkle tree, whose `root` is the hex-encoded fingerprint.

    Null text is treated as empty, i.e. one empty paragraph. Rows are processed independently.
    """
    tmp = unique_column_name(docs)
    trees = with_arrow_columns(
        docs, _build_trees, f"{tmp} {TREE_TYPE}", text_or_empty(text_col)
    )
    return trees.withColumn(tree_col, F.col(tmp)).drop(tmp)


def with_differences(pairs: DataFrame, old: Column, new: Column) -> DataFrame:
    """Diff the two trees in each row, descending only into branches that differ.

    `removed` and `added` are the zero-based, end-exclusive code point ranges of sentences found
    only in the old and only in the new text. Duplicate sentences are matched per occurrence, and a
    moved sentence is not an edit unless it moves to or from the end of a paragraph.
    `likeness` is the fraction of both texts covered by shared sentences, from 0 to 1. A null tree
    represents a missing document and always scores 0.
    """
    ddl = f"likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
    return with_arrow_columns(pairs, _compare_trees, ddl, old, new)


def find_changed_documents(
    old: DataFrame, new: DataFrame, id_col: str = "doc_id", tree_col: str = "tree"
) -> DataFrame:
    """Return the ids and diffs of documents whose root hashes differ between two corpus versions.

    `change` is added, removed or edited; the other columns come from `with_differences`. Rows with
    a null id cannot be matched and are dropped. For duplicate ids, the lowest root hash is used.
    """

    def deduplicate_trees(df: DataFrame, alias: str) -> DataFrame:
        trees = df.select(F.col(id_col).alias("id"), F.col(tree_col).alias(alias))
        return first_per_key(trees.dropna(), "id", F.col(alias)["root"])

    before, after = F.col("old"), F.col("new")
    pairs = deduplicate_trees(old, "old").join(
        deduplicate_trees(new, "new"), "id", "full"
    )
    pairs = pairs.filter(~before["root"].eqNullSafe(after["root"]))
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("edited")
    )
    return with_differences(pairs, before, after).select(
        F.col("id").alias(id_col),
        change.alias("change"),
        "likeness",
        "removed",
        "added",
    )


def _build_trees(texts: pa.Array) -> list[pa.StructArray]:
    roots, *levels = zip(*map(_build_tree, texts.to_pylist()))
    columns = [pa.array(roots), *map(_build_level_array, levels)]
    return [pa.StructArray.from_arrays(columns, ["root", *LEVELS])]


def _build_tree(text: str) -> tuple:
    """Return the root hash, followed by each level's concatenated digests and node lengths."""
    lines = text.split("\n")
    digests = [sha256(_PARAGRAPH + line.encode()).digest() for line in lines]
    lengths = [len(line) + 1 for line in lines]
    section_ends = [
        i
        for i, (digest, line, next_line) in enumerate(zip(digests, lines, lines[1:]), 1)
        if digest[0] % SECTION_PARAGRAPHS == 0
        or not line.strip()
        or next_line.startswith("#")
    ]
    spans = [slice(*bounds) for bounds in pairwise([0, *section_ends, len(lines)])]
    sections = [sha256(_SECTION + b"".join(digests[span])).digest() for span in spans]
    sentences = list(chain.from_iterable(map(_split_sentences, lines)))
    return (
        sha256(_ROOT + b"".join(sections)).hexdigest(),
        (
            b"".join([digest[:8] for digest in sections]),
            [sum(lengths[span]) for span in spans],
        ),
        (b"".join([digest[:8] for digest in digests]), lengths),
        (
            b"".join(map(xxh3_64_digest, map(str.encode, sentences))),
            list(map(len, sentences)),
        ),
    )


def _split_sentences(paragraph: str) -> list[str]:
    """Split into sentences, keeping trailing spaces and appending a newline to the last one."""
    for delimiter in SENTENCE_ENDS:
        paragraph = paragraph.replace(delimiter, delimiter + "\n")
    sentences = paragraph.split("\n")
    sentences[-1] += "\n"
    return sentences


def _build_level_array(of_each_tree: Sequence[tuple[bytes, list[int]]]) -> pa.ListArray:
    digests, lengths = zip(*of_each_tree)
    return _build_struct_list_array(
        np.cumsum([0, *map(len, lengths)]),
        digest=np.frombuffer(b"".join(digests), "<i8"),
        length=np.fromiter(chain.from_iterable(lengths), np.int32),
    )


def _build_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


class _Nodes(NamedTuple):
    """Nodes at one level of a batch of trees. `start` is an offset into the concatenated texts."""

    row: np.ndarray
    digest: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, trees: pa.StructArray, level: str) -> Self:
        node_lists = pc.struct_field(trees, level)
        row = np.repeat(
            np.arange(len(node_lists)), node_lists.value_lengths().fill_null(0)
        )
        digest, length = (field.to_numpy() for field in node_lists.flatten().flatten())
        return cls(row, digest, np.cumsum(length) - length, length)

    def take(self, indexer: np.ndarray) -> Self:
        return self._make(field[indexer] for field in self)

    def below(self, parents: Self) -> Self:
        ends = np.append(0, parents.start + parents.length)
        return self.take(
            self.start < ends[np.searchsorted(parents.start, self.start, "right")]
        )

    def unmatched(self, other: Self) -> Self:
        """Return the multiset difference of these nodes and `other`, keyed by row and digest."""
        keys = self.digest + self.row
        other_keys = np.sort(other.digest + other.row)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        occurrence_index = np.arange(len(keys)) - np.searchsorted(keys, keys)
        n_matches = np.searchsorted(other_keys, keys, "right") - np.searchsorted(
            other_keys, keys
        )
        return self.take(np.sort(order[occurrence_index >= n_matches]))

    def total_lengths(self, n_rows: int) -> np.ndarray:
        return np.bincount(self.row, self.length, n_rows).astype(np.int64)

    def spans(self, text_lengths: np.ndarray) -> pa.ListArray:
        """Return the text ranges these nodes cover in each row, merging adjacent ranges."""
        start = (
            self.start - (np.cumsum(text_lengths) - text_lengths)[self.row]
        ).astype(np.int32)
        end = start + self.length
        is_first = np.ones(len(start), bool)
        is_first[1:] = (np.diff(self.row) > 0) | (start[1:] != end[:-1])
        offsets = np.searchsorted(self.row[is_first], np.arange(len(text_lengths) + 1))
        return _build_struct_list_array(
            offsets, start=start[is_first], end=end[np.roll(is_first, -1)] - 1
        )


def _compare_trees(olds: pa.StructArray, news: pa.StructArray) -> tuple:
    """Diff a batch of tree pairs level by level; return similarity and removed and added ranges."""
    sides, n_rows = (olds, news), len(olds)
    is_changed = pc.not_equal(*(pc.struct_field(trees, "root") for trees in sides))
    is_changed = is_changed.fill_null(True).to_numpy(zero_copy_only=False)
    old, new = (_Nodes.of(trees, LEVELS[0]) for trees in sides)
    old_lengths = old.total_lengths(n_rows)
    new_lengths = new.total_lengths(n_rows)
    old = old.take(is_changed[old.row])
    new = new.take(is_changed[new.row])
    removed = old.unmatched(new)
    added = new.unmatched(old)
    for level in LEVELS[1:]:
        old = _Nodes.of(olds, level).below(removed)
        new = _Nodes.of(news, level).below(added)
        removed = old.unmatched(new)
        added = new.unmatched(old)
    total = old_lengths + new_lengths
    common = total - removed.total_lengths(n_rows) - added.total_lengths(n_rows)
    return (
        common / np.maximum(total, 1),
        removed.spans(old_lengths),
        added.spans(new_lengths),
    )
