"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter (Bloom, 1970) of its n-grams. The filters share their hash
functions and are stored bit-sliced: a slot holds one bit per language, so the AND of an n-gram's
slots is the bitmask of all languages that contain it. A text's hits are counted per language and
corrected for each filter's false positive rate, and the highest-scoring language is predicted.

N-grams have 1 to 4 characters, lie within one run of lowercased letters, and may include the
separator before or after it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.runtime import Workspace, iter_chunks, with_arrow_columns
from ledgerloom.sources.parquet import create_literal_df

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# A filter has 2 ** 21 slots. The three probes use disjoint bit ranges of an n-gram's 64-bit hash.
SLOT_BITS = 21
PROBE_SHIFTS = (1, 22, 43)
# At this limit the filters use 64 MB.
MAX_LANGUAGES = 256
# Minimum relative frequency of an n-gram in a language, which caps each filter at 500,000 n-grams.
MIN_RATE = 2e-6
# Exclude n-grams that are this many times as frequent in another language. Otherwise quotations
# and mislabelled rows would eventually add every n-gram to every filter.
MAX_RIVAL_RATIO = 8
# Added to a competing language's n-gram total, so that a rare, noisy label cannot exclude n-grams.
RIVAL_SMOOTHING = 10_000

_SLOT_MASK = (1 << SLOT_BITS) - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordIndex:
    """Dictionary-encoded words of a batch of texts, so that each distinct word is processed once.

    Distinct words are concatenated, each preceded by a separator. Non-letters are also separators.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary)
        self.codes = encoded.indices.to_numpy()
        self.text_starts = word_lists.offsets.to_numpy()[:-1]
        self.lengths = pc.utf8_length(vocabulary).to_numpy() + 1
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary), " "
        )
        code_points = np.frombuffer(
            f" {joined[0]}{' ' * MAX_NGRAM_LENGTH}".encode("utf-32-le"), np.uint32
        )
        self._is_letter = np.char.isalpha(code_points.view("U1"))
        self._points = code_points * self._is_letter

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash at every position and a mask of valid starts."""
        num_positions = len(self._points) - MAX_NGRAM_LENGTH
        is_letter = [
            self._is_letter[n : n + num_positions] for n in range(MAX_NGRAM_LENGTH)
        ]
        hashes = np.full(num_positions, _HASH_MULTIPLIER)
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (
                hashes + self._points[size - 1 : size - 1 + num_positions]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            if size <= 2:
                yield hashes.view(np.int64), np.logical_or.reduce(is_letter[:size])
            else:
                yield hashes.view(np.int64), np.logical_and.reduce(
                    is_letter[1 : size - 1]
                )

    def occurrences(self) -> np.ndarray:
        """Return the number of occurrences, across all texts, of the word at each position."""
        return np.repeat(np.bincount(self.codes), self.lengths)

    def sum_by_text(self, position_values: np.ndarray) -> np.ndarray:
        word_starts = np.cumsum(self.lengths) - self.lengths
        word_sums = np.add.reduceat(position_values, word_starts, dtype=np.int64)
        return np.add.reduceat(word_sums[self.codes], self.text_starts)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters by language, most frequent first. Language n is bit n % 8 of plane n // 8."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and the fraction of its n-grams that match it."""
        predictions = [
            self._predict_chunk(_WordIndex(chunk)) for (chunk,) in iter_chunks(texts)
        ]
        return tuple(np.concatenate(column) for column in zip(*predictions))

    def _predict_chunk(self, word_index: _WordIndex) -> tuple[np.ndarray, np.ndarray]:
        language_masks, ngram_flags = [], []
        for hashes, is_ngram in word_index.grams():
            slots = (hashes >> shift & _SLOT_MASK for shift in PROBE_SHIFTS)
            probe_results = [self.planes.take(slot, axis=1) for slot in slots]
            language_masks.append(np.bitwise_and.reduce(probe_results) * is_ngram)
            ngram_flags.append(is_ngram.view(np.uint8))

        ngram_counts = word_index.sum_by_text(sum(ngram_flags))
        best_language = np.full(len(ngram_counts), UNDETERMINED, object)
        best_score = np.full(len(ngram_counts), -np.inf)
        for n, (language, fp_rate) in enumerate(
            zip(self.languages, self.false_positive_rates)
        ):
            hits = word_index.sum_by_text(
                sum(mask[n // 8] >> n % 8 & 1 for mask in language_masks)
            )
            # Correct for false positives: a fraction `fp_rate` of absent n-grams also match.
            score = 1 - (ngram_counts - hits) / np.maximum(ngram_counts, 1) / (
                1 - fp_rate
            )
            is_better = (score > best_score) & (ngram_counts > 0)
            best_language[is_better], best_score[is_better] = language, score[is_better]
        return best_language, best_score.clip(0, 1)


def fit_language_filters(
    training_df: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageFilters:
    """Build the filters from n-gram counts over all rows with a label and at least one letter.

    Rows are not deduplicated. More than `MAX_LANGUAGES` labels raise a `ValueError`. That limit and
    the fixed filter size bound the data collected to the driver, regardless of corpus size.
    """
    spark = training_df.sparkSession
    texts = training_df.select(text_or_empty(text_col), F.col(lang_col).cast("string"))
    partial_counts = texts.toDF("text", "lang").dropna()
    partial_counts = partial_counts.mapInArrow(
        _count_ngrams, "gram bigint, uses bigint, lang string"
    )
    with Workspace(spark) as workspace:
        ngram_counts = workspace.table(
            partial_counts.groupBy("gram", "lang").agg(F.sum("uses").alias("uses"))
        )
        totals = ngram_counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        totals = (
            totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"The column {lang_col} holds more than {MAX_LANGUAGES} languages."
            )
        languages = create_literal_df(
            spark,
            {"lang": "string", "total": "bigint", "number": "int"},
            (row.asDict() | {"number": n} for n, row in enumerate(totals)),
        )
        bitmaps = _build_filter_bitmaps(
            ngram_counts.join(F.broadcast(languages), "lang")
        ).toArrow()

    filters = np.zeros((len(totals), 1 << SLOT_BITS - 6), "<i8")
    filters[bitmaps["number"].to_numpy(), bitmaps["word"].to_numpy()] = bitmaps[
        "bits"
    ].to_numpy()
    planes = np.zeros((-(-len(totals) // 8), 1 << SLOT_BITS), np.uint8)
    fp_rates = []
    for n, bitmap in enumerate(filters):
        slots = np.unpackbits(bitmap.view(np.uint8), bitorder="little")
        planes[n // 8] |= slots << n % 8
        fp_rates.append(slots.mean() ** len(PROBE_SHIFTS))
    return LanguageFilters([row["lang"] for row in totals], planes, np.array(fp_rates))


def with_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and a `score` from 0 to 1, based only on the text.

    The score is the fraction of the text's n-grams found in that language. Ties go to the language
    with more training text. The result is `und` with score 0 if the text is null or has no letters,
    or if no languages were fitted. Does not require a shuffle.
    """
    output_schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs, filters.predict, output_schema, text_or_empty(text_col)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for (texts,) in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                word_index = _WordIndex(texts)
                word_counts = word_index.occurrences()
                for hashes, is_ngram in word_index.grams():
                    ngrams = pa.table(
                        {"gram": hashes[is_ngram], "uses": word_counts[is_ngram]}
                    )
                    counts = ngrams.group_by("gram", use_threads=False).aggregate(
                        [("uses", "sum")]
                    )
                    columns = (
                        counts["gram"],
                        counts["uses_sum"],
                        pa.repeat(language, len(counts)),
                    )
                    yield from pa.table(
                        columns, names=["gram", "uses", "lang"]
                    ).to_batches()


def _build_filter_bitmaps(ngram_counts: DataFrame) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter."""
    count, total = F.col("uses"), F.col("total")
    max_smoothed_rate = F.max(count / (total + RIVAL_SMOOTHING)).over(
        Window.partitionBy("gram")
    )
    threshold = F.greatest(F.col("rival") / MAX_RIVAL_RATIO, F.lit(MIN_RATE))
    selected_ngrams = ngram_counts.withColumn("rival", max_smoothed_rate).filter(
        count / total >= threshold
    )
    probes = (
        F.shiftright("gram", shift).bitwiseAND(_SLOT_MASK) for shift in PROBE_SHIFTS
    )
    slots = selected_ngrams.select("number", F.explode(F.array(*probes)).alias("slot"))
    slots_by_word = slots.groupBy("number", F.shiftright("slot", 6).alias("word"))
    return slots_by_word.agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    )
