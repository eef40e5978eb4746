"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from ledgerloom.learning import activity, failures, segments, unusual
from ledgerloom.queries import learning
from ledgerloom.queries.snapshot_sql import WALLET_TRANSACTIONS, STAGED
from ledgerloom.schemas import DWH_TRANSACTIONS
from ledgerloom.sources.store import Store
from tests import awkward_ledger
from tests.support import (
    A,
    B,
    C,
    D,
    assert_same_rows,
    at,
    rows_of,
    run_sql,
    staged,
    transfer,
    write_snapshot,
)

HELD_OUT_FLAGS = f"""
WITH {STAGED}
SELECT transaction_id, is_error FROM staged WHERE transaction_timestamp >= '2024-03-01'
"""
HELD_OUT_ACTIVITY = f"""
WITH {WALLET_TRANSACTIONS}
SELECT wallet_address, count(*) FILTER (day < '2024-03-11') AS history,
    max(day) FILTER (day < '2024-03-11'), bool_or(day BETWEEN '2024-03-11' AND '2024-03-24')
FROM owned GROUP BY 1 HAVING history > 0
"""
WALLET_FEATURES = f"""
WITH {STAGED}
SELECT wallet_address, ln(1 + count(*)), ln(1 + sum(if(value_eth > 0, value_eth, 0))),
    count(*) FILTER (from_address = wallet_address) / count(*),
    count(*) FILTER (is_error) / count(*)
FROM staged WHERE wallet_address IS NOT NULL GROUP BY 1
"""


def area_under_roc(label_score_pairs) -> float:
    labelled_pairs = [pair for pair in label_score_pairs if pair[0] is not None]
    scores_pdf = pd.DataFrame(labelled_pairs, columns=["label", "score"])
    positives = scores_pdf.label.sum()
    negatives = (~scores_pdf.label).sum()
    positive_rank_sum = scores_pdf.score.rank()[scores_pdf.label].sum()
    return (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def write_modified_ledger(output_dir, get_overrides) -> str:
    rows = awkward_ledger.tables(seed=1)[DWH_TRANSACTIONS]
    return write_snapshot(
        output_dir, {DWH_TRANSACTIONS: [row | get_overrides(row) for row in rows]}
    )


def test_failure_model_meets_holdout_auc_threshold(spark, data_root):
    scored_df = learning.predict_failed_transactions(spark, str(data_root / "sf0.1"))
    assert area_under_roc(rows_of(scored_df, "is_error", "failure_probability")) >= 0.75


def test_failure_model_has_no_leakage_from_gas_used_or_labels(
    spark, awkward_snapshot, tmp_path
):
    def get_overrides(row):
        is_holdout = row["tx_timestamp"] and row["tx_timestamp"] >= at("03-01")
        is_error = not row["is_error"] if is_holdout else row["is_error"]
        return {"gas_used": row["id"], "is_error": is_error}

    scored = rows_of(learning.predict_failed_transactions(spark, awkward_snapshot))
    assert_same_rows(
        [row[:2] for row in scored], run_sql(awkward_snapshot, HELD_OUT_FLAGS)[1]
    )
    assert all(0 <= probability <= 1 for _, _, probability in scored)
    rescored = rows_of(
        learning.predict_failed_transactions(
            spark, write_modified_ledger(tmp_path, get_overrides)
        )
    )
    assert [row[::2] for row in rescored] == [row[::2] for row in scored]


def test_saved_failure_model_scores_new_batches(spark, store):
    with pytest.raises(LookupError):
        failures.score_failures(staged(spark, []), store)
    training_rows = [
        transfer(n, receiver=[B, C][n % 2], is_error=n % 4 == 1) for n in range(400)
    ]
    failures.train_failure_model(staged(spark, training_rows), store)

    new_rows = [
        transfer(n, receiver=receiver) for n, receiver in enumerate([B, "stranger", C])
    ]
    scored_df = failures.score_failures(
        staged(spark, new_rows), Store(spark, store.root)
    )
    reliable_score, unseen_score, failing_score = (row[2] for row in rows_of(scored_df))
    assert reliable_score < unseen_score < failing_score


def test_two_week_activity_model_meets_holdout_auc_threshold(spark, data_root):
    scored_df = learning.predict_wallet_activity(spark, str(data_root / "sf0.1"))
    assert (
        area_under_roc(rows_of(scored_df, "was_active", "active_probability")) >= 0.78
    )


def test_activity_model_has_no_leakage_from_future_rows(
    spark, awkward_snapshot, tmp_path
):
    def get_overrides(row):
        is_holdout = row["tx_timestamp"] and row["tx_timestamp"] >= at("03-11")
        return {"wallet_address": D, "tx_timestamp": at("03-11")} if is_holdout else {}

    scored = rows_of(learning.predict_wallet_activity(spark, awkward_snapshot))
    assert_same_rows(
        [row[:4] for row in scored], run_sql(awkward_snapshot, HELD_OUT_ACTIVITY)[1]
    )
    assert all(0 <= row[4] <= 1 for row in scored)
    rescored = rows_of(
        learning.predict_wallet_activity(
            spark, write_modified_ledger(tmp_path, get_overrides)
        )
    )
    assert [row[::4] for row in rescored] == [row[::4] for row in scored]


def test_models_predict_half_probability_without_training_data(spark, store):
    new_df = staged(spark, [transfer(1, receiver=None, value=None, gas_price=None)])
    failures.train_failure_model(staged(spark, []), store)
    assert rows_of(failures.score_failures(new_df, store), "failure_probability") == [
        (0.5,)
    ]
    daily_df = activity.count_daily_wallet_activity(new_df)
    cutoff = at("01-05").date()
    activity.train_activity_model(daily_df, store, cutoff)
    assert rows_of(
        activity.score_activity(daily_df, store, cutoff), "active_probability"
    ) == [(0.5,)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    rows = rows_of(learning.wallet_segments(spark, str(data_root / scale)))
    features = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )


def test_segment_features_match_reference_sql(spark, awkward_snapshot):
    features_df = learning.wallet_segments(spark, awkward_snapshot).drop("segment")
    assert_same_rows(
        features_df.collect(), run_sql(awkward_snapshot, WALLET_FEATURES)[1]
    )


def test_saved_segment_model_trained_on_constant_features_assigns_new_wallets(
    spark, store
):
    training_rows = [transfer(n, f"wallet{n}", value="0.1") for n in range(7)]
    segments.train_segments(
        segments.build_wallet_features(staged(spark, training_rows)), store
    )
    new_features_df = segments.build_wallet_features(
        staged(spark, [transfer(1, A, value="500")])
    )
    assigned_df = segments.assign_segments(new_features_df, Store(spark, store.root))
    assert rows_of(assigned_df, "segment") == [(0,)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = Random(5)

    def make_transfer(tx_id, wallet, typical_amount, hour, counterparty=C):
        timestamp = at("01-01") + timedelta(
            days=tx_id % 60, hours=hour + rng.randrange(2)
        )
        value = f"{typical_amount * rng.uniform(0.8, 1.2):.6f}"
        return transfer(tx_id, wallet, wallet, counterparty, value, timestamp)

    # Inject wallet B's usual amount, counterparty and hour into wallet A's history as anomalies.
    rows = [make_transfer(n, A, 1, 9) for n in range(200)]
    rows += [make_transfer(n, B, 500, 21, D) for n in range(200, 400)]
    rows += [
        make_transfer(1001, A, 500, 9),
        make_transfer(1002, A, 1, 9, D),
        make_transfer(1003, A, 1, 21),
    ]
    rows += [transfer(1004, A, None, None, None, None), transfer(1005, None)]
    scored_df = unusual.score_transfer_anomalies(staged(spark, rows))
    top_df = scored_df.orderBy(scored_df.unusual_score.desc()).limit(3)
    top_reasons = rows_of(top_df, "transaction_id", "main_reason")
    assert top_reasons == [(1001, "amount"), (1002, "counterparty"), (1003, "hour")]
    null_fields_df = scored_df.where("transaction_id > 1003")
    assert rows_of(
        null_fields_df, "transaction_id", "unusual_score", "main_reason"
    ) == [(1004, 0.0, None)]


def test_edge_case_rows_get_finite_anomaly_scores(spark, awkward_snapshot):
    scores = rows_of(
        learning.unusual_transfer_scores(spark, awkward_snapshot), "unusual_score"
    )
    count_sql = f"WITH {STAGED} SELECT count(wallet_address) FROM staged"
    ((expected_count,),) = run_sql(awkward_snapshot, count_sql)[1]
    assert len(scores) == expected_count
    assert all(0 <= score < 1000 for (score,) in scores)


@pytest.mark.parametrize(
    "query",
    [
        learning.predict_failed_transactions,
        learning.predict_wallet_activity,
        learning.wallet_segments,
        learning.unusual_transfer_scores,
    ],
)
def test_empty_ledger_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_snapshot(tmp_path, {})).collect() == []
