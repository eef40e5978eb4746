import re
from collections import Counter
from random import Random

import pytest

from ledgerloom.llm import quality, queries
from ledgerloom.llm.quality import Rule
from tests.llm.corpus import (
    documents,
    join_words,
    run_sql,
    with_clashing_columns,
    words,
)
from tests.support import sort_rows, rows_of

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    counts = (
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return len(tokens), *counts, len(repeated), failed


def test_metrics_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = Random(6)
    # Synthetic low-quality text.
    texts = [
        None,
        "",
        " \n\n \n",
        "a " * 8,
        "a " * 9,
        "😀# <é>\x0bx\nx\nx\r\nx",
        "| " * 50_000,
    ]
    texts += [join_words(words(1, 100_000), words(1, 30)), "x" * 1_000_000]
    texts += [
        "".join(rng.choices(["a ", "b\n", "$ "], [5, 5, 1], k=5 * n)) for n in range(40)
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, ""), (1, "")]
    scored_df = quality.score_quality(with_clashing_columns(documents(spark, rows)))
    expected = sort_rows((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert rows_of(scored_df, "doc_id", *BASE) == expected
    assert scored_df.filter("kept and base_failed or kept is null").isEmpty()


def test_label_model_recovers_accuracies_and_downweights_weak_rule(spark):
    rng, accuracies = Random(7), [0.95, 0.9, 0.8, 0.6]

    def sample_votes() -> list[int]:
        true_label = 1 if rng.random() < 0.7 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return [vote if rng.random() < 0.8 else 0 for vote in votes]

    rules = [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    votes_df = spark.createDataFrame(
        [sample_votes() for _ in range(10_000)], "a int, b int, c int, d int"
    )
    model = quality.fit_label_model(votes_df, rules)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.025
    )
    conflicts_df = votes_df.filter("a > 0 and b = 0 and c = 0 and d < 0")
    assert conflicts_df.select(model.probability()).first()[0] > 0.9


def test_predictions_match_held_out_labels(spark, data_root):
    labels = run_sql(data_root / "sf0.01", "from labels")
    scored_df = queries.quality_verdicts(spark, str(data_root / "sf0.01"))
    predictions = dict(rows_of(scored_df.filter("not base_failed"), "doc_id", "kept"))
    for label in (0, 1):
        ids = [
            row["doc_id"]
            for row in labels
            if row["quality"] == label and row["doc_id"] in predictions
        ]
        assert (
            sum(predictions[doc_id] == label for doc_id in ids) >= 0.95 * len(ids) > 0
        )


def test_handles_empty_input(spark):
    assert quality.score_quality(documents(spark, [])).collect() == []
