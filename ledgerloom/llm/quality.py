"""Quality filtering by weak supervision (Ratner et al., 2016), without labelled data.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
estimates the rules' accuracies from their agreement, and texts are filtered on the posterior
probability of being good. A single noisy rule therefore cannot override the reliable ones.

Text metrics are computed once, in the JVM. The model is fitted on all documents but needs only the
count of each distinct vote combination, so its input size is bounded by the number of rules.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import WORD, has_word, index_range, let, text_or_empty
from ledgerloom.llm.runtime import keep

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Must be a power of two.
REPEAT_WINDOW = 8
# Twelve rules have at most 3 ** 12 = 531,441 vote combinations.
MAX_RULES = 12
# The initial and prior accuracy of each rule, and the prior's weight as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20
MAX_ITERATIONS = 500
TOLERANCE = 1e-9

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"the of and to a in is that for it with was".split(),
    *"le la les de des du et un une est qui dans".split(),
    *"der die das und den von zu mit ist nicht ein sich".split(),
    *"el los las y en que del por con se una para".split(),
)
# A typical prose word: only the first letter may be uppercase, with limited punctuation around it.
_PLAIN_WORD_PATTERN = (
    r"""\A["'(«“]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')»”]?[.,;:?!]?["')»”]?\z"""
)
_SENTENCE_END_PATTERN = r"""[.?!"”»。]\s*+\z"""


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on `compute_text_metrics` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.92 * word_chars"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule(
        "stop_words", "n_stop_words < 0.02 * n_words", "n_stop_words > 0.08 * n_words"
    ),
    Rule(
        "sentences",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines > 0.8 * n_lines",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * n_letters"),
    Rule("digits", "n_digits > 0.2 * word_chars"),
    Rule("word_length", "word_chars not between 3 * n_words and 10 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_words", "n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's accuracy when it does not abstain."""

    rules: Sequence[Rule]
    good_share: float
    accuracies: Sequence[float]

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its metrics."""
        logit = F.lit(_log_odds(self.good_share))
        for rule, accuracy in zip(self.rules, self.accuracies):
            logit += rule.vote() * _log_odds(accuracy)
        return 1 / (1 + F.exp(-logit))


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fit a label model on all rows and return their ids, metrics and `apply_label_model` columns.

    Null text is treated as empty and fails the minimum word count. Duplicate rows and rows with
    null ids are included in both the fit and the output.
    """
    metrics = keep(compute_text_metrics(docs, id_col, text_col))
    return apply_label_model(metrics, fit_label_model(metrics, rules), min_probability)


def apply_label_model(
    metrics: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    """Add `base_failed`, `kept`, `quality` (the posterior) and `objections` (rules voting bad).

    Regardless of the votes, a text fails if it has fewer than 20 words or over 30% of them are in
    repeated n-grams. Otherwise it is kept if its quality is at least `min_probability`.
    """
    n_words = F.col("n_words")
    quality = model.probability()
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = F.array(
        *(F.when(rule.vote() < 0, rule.name) for rule in model.rules)
    )
    return metrics.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (quality >= min_probability),
            "quality": quality,
            "objections": F.array_compact(failed_rules),
        }
    )


def fit_label_model(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies by expectation-maximisation (Dawid and Skene, 1979).

    Assumes that rule errors are independent and that no rule is worse than chance.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"A label model takes 1 to {MAX_RULES} rules.")
    histogram = sorted(
        metrics.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    n_texts = sum(count for _, count in histogram)
    good_share, accuracies = 0.5, [PRIOR_ACCURACY] * len(rules)
    for _ in range(MAX_ITERATIONS):
        weights = [_log_odds(accuracy) for accuracy in accuracies]
        n_good, correct_counts, vote_counts = 0.0, [0.0] * len(rules), [0] * len(rules)
        for votes, count in histogram:
            logit = _log_odds(good_share) + math.fsum(
                v * w for v, w in zip(votes, weights)
            )
            posterior = 1 / (1 + math.exp(-logit))
            n_good += count * posterior
            for i, vote in enumerate(votes):
                if vote:
                    vote_counts[i] += count
                    correct_counts[i] += count * (
                        posterior if vote > 0 else 1 - posterior
                    )
        previous_params = [good_share, *accuracies]
        good_share = (n_good + PRIOR_VOTES / 2) / (n_texts + PRIOR_VOTES)
        accuracies = [
            max(
                (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (n_votes + PRIOR_VOTES),
                0.5,
            )
            for n_correct, n_votes in zip(correct_counts, vote_counts)
        ]
        if math.dist(previous_params, [good_share, *accuracies]) < TOLERANCE:
            break
    return LabelModel(rules, good_share, accuracies)


def compute_text_metrics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the counts used by the rules. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Blank lines
    are ignored. `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts
    words covered by an 8-gram that occurs more than once, including its first occurrence.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    df = df.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), has_word),
            # Text is mostly lowercase letters and whitespace; strip them so later regexes scan less.
            "rare": F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""),
        }
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("rare", f"[^{char_class}]+", ""))

    word_chars = F.length(F.array_join(words, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_sentence_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_SENTENCE_END_PATTERN))
        ),
        "n_plain_words": F.size(
            F.filter(words, lambda word: word.rlike(_PLAIN_WORD_PATTERN))
        ),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(*STOP_WORDS))),
        "n_letters": word_chars
        - F.length(F.regexp_replace("rare", r"[\p{L}\p{M}]+", "")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
    }
    metric_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return df.select(F.col("id").alias(id_col), *metric_cols)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorts to find duplicates unless all hashes are distinct."""
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        deltas = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
        )
        return F.aggregate(deltas, F.lit(0), lambda acc, x: acc + x)

    width = F.lit(REPEAT_WINDOW)
    distinct_hashes = F.array_distinct(_window_hashes(words))
    ngrams = F.transform(
        starts, lambda i: F.struct(ngram_at(i).alias("words"), i.alias("start"))
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(distinct_hashes) > F.size(words) - REPEAT_WINDOW, 0).otherwise(
        exact_count
    )


def _window_hashes(words: Column) -> Column:
    """Hash each n-gram by combining the hashes of its two halves, which avoids copying words."""

    def combine_halves(halves: Column, width: int) -> Column:
        count = F.greatest(F.size(halves) - width, F.lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, width + 1, count)
        return F.zip_with(left, right, lambda a, b: F.shiftleft(a, width).bitwiseXOR(b))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(combine_halves, width=2**power))
    return hashes


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
