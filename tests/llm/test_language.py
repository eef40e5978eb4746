from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import language, queries
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    documents,
    run_sql,
    with_clashing_columns,
)
from tests.support import rows_of

# Use ten synthetic languages so the Bloom filters span two planes.
ALPHABETS = "abc def ghi jkl mno pqr stu vwx äöü αβγ".split()


def generate_text(alphabet: str, seed: int, num_words: int = 400) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(generate_text(alphabet, 1), alphabet) for alphabet in ALPHABETS]
    rows += [
        rows[0],
        ("yz yz", None),
        (None, "void"),
        ("123", "digits"),
        ("def", "abc"),
    ]
    return language.fit_language_filters(
        with_clashing_columns(create_labelled_df(spark, rows))
    )


def test_predicts_every_language_on_unseen_text(filters):
    predictions, scores = filters.predict(
        pa.array([generate_text(alphabet, 2, 5).upper() for alphabet in ALPHABETS])
    )
    assert (
        list(predictions) == ALPHABETS == sorted(filters.languages)
        and min(scores) > 0.95
    )


def test_handles_edge_case_rows(spark, filters):
    cases = [
        (None, "und", 0),
        ("", "und", 0),
        ("12 -- 😀\x00", "und", 0),
        ("e", "def", 0.75),
        ("e", "def", 0.75),
        ("yz", "abc", 0),
        ("1 " * 600_000 + "ghighi", "ghi", 1),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, case[0]) for case in cases])
    )
    rows = language.with_language(docs_df, filters).collect()
    assert [row.score for row in rows] == pytest.approx(
        [case[2] for case in cases], abs=1e-6
    )
    assert [row.lang_pred for row in rows if row.text != "yz"] == [
        case[1] for case in cases if case[0] != "yz"
    ]
    assert rows[5].lang_pred in ALPHABETS
    assert_clashing_columns_unchanged(rows)


def test_tie_break_prefers_language_with_more_training_text(spark):
    rows = [("same words", "aa"), ("same words " * 2, "zz")]
    predictions, _ = language.fit_language_filters(
        create_labelled_df(spark, rows)
    ).predict(pa.array(["same"]))
    assert list(predictions) == ["zz"]


def test_corrects_for_false_positives_in_saturated_filter(filters):
    planes = filters.planes.copy()
    rates = filters.false_positive_rates.copy()
    planes[0] |= np.random.default_rng(0).random(planes.shape[1]) < 0.9
    text = pa.array(
        [
            generate_text("def", 3, 200)
            + " "
            + generate_text("бвгджзклмнпрстфхцчш", 3, 300)
        ]
    )
    assert list(replace(filters, planes=planes).predict(text)[0]) == ["abc"]
    rates[0] = 0.9**3
    assert list(
        replace(filters, planes=planes, false_positive_rates=rates).predict(text)[0]
    ) == ["def"]


def test_handles_empty_inputs(spark, filters):
    empty_filters = language.fit_language_filters(create_labelled_df(spark, []))
    predictions_df = language.with_language(
        documents(spark, [(1, "words")]), empty_filters
    )
    assert rows_of(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert language.with_language(documents(spark, []), filters).collect() == []


def test_held_out_accuracy(spark, data_root):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in run_sql(data_root / "sf0.01", "from documents")
    }
    rows = queries.language_predictions(spark, str(data_root / "sf0.01")).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct) > 0
