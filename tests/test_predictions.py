"""Test model accuracy on held-out outcomes and check for leakage of future data."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, datediff, lit, when

from subtide.models.churn import predict_churn
from subtide.models.conversion import score_leads
from subtide.models.failures import charge_features
from subtide.models.forecast import forecast_revenue
from subtide.models.snapshots import subscriber_snapshots
from subtide.models.training import ModelArtifactStore
from subtide.models.uplift import estimate_uplift
from subtide.models.value import predict_revenue
from subtide.operators.joins import salted_join
from subtide.queries import predictions
from subtide.queries.definitions import sql_definition
from subtide.queries.inputs import Inputs
from tests.support import (
    assert_same_rows,
    make_email_row,
    build_clean_emails_df,
    make_payment_row,
    build_clean_transactions_df,
    make_subscriber_row,
    rows_of,
    run_queries,
    run_sql,
    make_subscribers_df,
)

# Map each query to its prediction column and the SQL defining its scored population and actual outcomes.
POPULATIONS = {
    "churn_prediction": ("churn_probability", "churn_outcomes"),
    "lead_conversion_scores": ("conversion_probability", "lead_outcomes"),
    "payment_failure_prediction": ("failure_probability", "charge_outcomes"),
    "ltv_prediction": ("predicted_revenue", "revenue_outcomes"),
    "mrr_forecast": ("forecast_mrr", "forecast_outcomes"),
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    return run_queries(
        spark, {name: getattr(predictions, name) for name in POPULATIONS}, odd_dir
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("name", POPULATIONS)
def test_scores_full_population_on_edge_case_data(name, on_odd_rows, odd_dir):
    prediction_col, outcomes_query = POPULATIONS[name]
    columns, rows = on_odd_rows[name].result()
    col_index = [column for column, _ in columns].index(prediction_col)
    _, expected = run_sql(sql_definition(outcomes_query), odd_dir)
    assert_same_rows([row[:col_index] + row[col_index + 1 :] for row in rows], expected)
    assert all(
        0 <= row[col_index] <= (1 if prediction_col.endswith("probability") else 1e6)
        for row in rows
    )


@pytest.mark.parametrize(
    "name, folder, least_auc, calibration",
    [
        ("churn_prediction", "churn", 0.72, 0.03),
        ("lead_conversion_scores", "conversion", 0.62, 0.03),
        ("payment_failure_prediction", "payment_failure", 0.65, 0.01),
    ],
)
def test_classifiers_meet_holdout_thresholds_and_report_metrics(
    spark, large_sample_dir, root, name, folder, least_auc, calibration
):
    scores = getattr(predictions, name)(spark, large_sample_dir, str(root)).toPandas()
    probabilities = scores.iloc[:, 1]
    labels = scores.iloc[:, 2]
    assert roc_auc(probabilities, labels) >= least_auc
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=calibration)
    metrics = json.loads((root / "models" / folder / "quality.json").read_text())
    assert metrics["rows"] == len(scores)
    assert metrics["roc_auc"] == pytest.approx(roc_auc(probabilities, labels), abs=1e-3)


def test_predicted_revenue_beats_past_revenue_baseline(spark, large_sample_dir):
    scores = predictions.ltv_prediction(spark, large_sample_dir).toPandas()
    errors = (
        scores[["predicted_revenue", "past_revenue"]]
        .sub(scores.actual_revenue, axis=0)
        .abs()
        .mean()
    )
    assert errors.predicted_revenue <= 0.6 * errors.past_revenue
    assert scores.predicted_revenue.sum() == pytest.approx(
        scores.actual_revenue.sum(), rel=0.05
    )


def test_forecast_beats_last_month_baseline(spark, large_sample_dir):
    forecast = predictions.mrr_forecast(spark, large_sample_dir).toPandas()
    errors = (
        forecast[["forecast_mrr", "baseline_mrr"]]
        .sub(forecast.actual_mrr, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_mrr <= 0.9 * errors.baseline_mrr
    assert forecast.forecast_mrr.sum() == pytest.approx(
        forecast.actual_mrr.sum(), rel=0.05
    )


def test_forecast_includes_annual_renewals_and_ignores_future_payments(spark):
    history = [
        make_payment_row(
            f"x{year}{n}", f"u{n}", date(year, 1, 15), 100, plan_type="annual"
        )
        for year in (2022, 2023, 2024)
        for n in range(10)
    ] + [
        make_payment_row(f"y{year}", "v", date(year, 9, 1), 100, plan_type="annual")
        for year in (2023, 2024)
    ]
    future_payments = [
        make_payment_row("z", "w", date(2024, 12, 1), 5000),
        make_payment_row("zz", "w", date(2025, 1, 1), partner_id="P9"),
    ]
    forecast_df = forecast_revenue(
        build_clean_transactions_df(spark, history + future_payments), date(2024, 12, 1)
    ).orderBy("month")
    assert rows_of(forecast_df, "forecast_mrr", "actual_mrr") == [
        (0.0, 5000.0),
        (1000.0, 0.0),
        (0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "predict, learned",
    [(predict_churn, "churn_probability"), (predict_revenue, "predicted_revenue")],
)
def test_predictions_ignore_data_after_cutoff(
    spark, sample_dir, tmp_path, predict, learned
):
    inputs = Inputs(spark, sample_dir)
    cutoff = date(2024, 9, 2)
    tables = inputs.dimension, inputs.emails, inputs.payments
    full_df = predict(
        *tables, cutoff, date(2025, 3, 1), ModelArtifactStore(f"{tmp_path}/full")
    )
    unknown = lit("unknown")
    censored_churn_date = when(col("churn_date") <= cutoff, col("churn_date"))
    censored_df = predict(
        inputs.dimension.withColumns(
            {
                "churn_date": censored_churn_date,
                "status": unknown,
                "churn_reason": unknown,
            }
        ),
        inputs.emails.where(col("sent_date") <= cutoff),
        inputs.payments.where(col("transaction_date") <= cutoff),
        cutoff,
        cutoff,
        ModelArtifactStore(f"{tmp_path}/blind"),
    )
    assert_same_rows(
        rows_of(censored_df, "subscriber_id", learned),
        rows_of(full_df, "subscriber_id", learned),
    )
    assert set(rows_of(censored_df, censored_df.columns[-1])) == {(None,)}
    assert json.loads((tmp_path / "blind/quality.json").read_text())["rows"] == 0


def test_saved_model_scores_later_snapshot(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    store = ModelArtifactStore(str(tmp_path))
    predict_churn(
        inputs.dimension,
        inputs.emails,
        inputs.payments,
        date(2024, 12, 1),
        date(2024, 12, 1),
        store,
    )
    snapshot_df = subscriber_snapshots(
        inputs.dimension, inputs.emails, inputs.payments, date(2025, 3, 1)
    )
    assert (
        0.05
        < store.load().transform(snapshot_df).agg(avg("churn_probability")).first()[0]
        < 0.3
    )


def test_lead_scores_ignore_later_emails_and_immature_labels(
    spark, sample_dir, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    period = (date(2024, 7, 1), date(2024, 12, 31))
    full_df = score_leads(
        inputs.dimension, inputs.emails, *period, ModelArtifactStore(f"{tmp_path}/full")
    )
    days_to_convert = datediff("conversion_date", "acquisition_date")
    is_label_immature = (col("acquisition_date") >= date(2024, 5, 2)) & (
        days_to_convert > 7
    )
    censored_columns = {
        "conversion_date": when(is_label_immature, None).otherwise(
            col("conversion_date")
        ),
        "is_converted": when(is_label_immature, False).otherwise(col("is_converted")),
    }
    first_week_df = inputs.emails.join(
        inputs.dimension.select("subscriber_id", "acquisition_date"), "subscriber_id"
    )
    first_week_df = first_week_df.where(
        datediff("sent_date", "acquisition_date") <= 7
    ).drop("acquisition_date")
    censored_df = score_leads(
        inputs.dimension.withColumns(censored_columns),
        first_week_df,
        *period,
        ModelArtifactStore(f"{tmp_path}/blind"),
    )
    assert_same_rows(
        rows_of(censored_df.drop("converted")), rows_of(full_df.drop("converted"))
    )


def test_charge_features_use_only_prior_days(spark):
    def compute_features(*statuses):
        days = ["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03"]
        rows = [
            make_payment_row(f"x{n}", "u1", day, status=status)
            for n, (day, status) in enumerate(zip(days, statuses))
        ]
        features_df = charge_features(build_clean_transactions_df(spark, rows))
        return rows_of(features_df.where("transaction_id = 'x1'").drop("failed"))

    baseline = compute_features("success", "success", "success", "success")
    assert compute_features("success", "failed", "failed", "failed") == baseline
    assert compute_features("failed", "success", "success", "success") != baseline


def test_salting_skewed_partner_days_preserves_features(spark, odd_dir, monkeypatch):
    payments_df = Inputs(spark, odd_dir).payments
    unsalted_rows = rows_of(charge_features(payments_df))
    monkeypatch.setitem(salted_join.__kwdefaults__, "rows_per_salt", 2)
    monkeypatch.setitem(salted_join.__kwdefaults__, "max_broadcast_rows", 0)
    assert_same_rows(rows_of(charge_features(payments_df)), unsalted_rows)


def test_uplift_recovers_simulated_effect_despite_confounding(spark, tmp_path):
    """In this synthetic data, the email reduces churn only for monthly plans and mostly targets high-risk users."""
    rng, as_of = random.Random(8), date(2025, 3, 1)
    subscribers, emails = [], []
    for n in range(12_000):
        plan = rng.choice(["monthly", "annual"])
        country = rng.choice(["FR", "BE"])
        churn_date = None
        for months_ago in (10, 7, 4):
            day = as_of - timedelta(days=30 * months_ago)
            is_treated = rng.random() < (0.7 if country == "BE" else 0.2)
            if is_treated:
                emails.append(
                    make_email_row(
                        f"e{n}-{months_ago}",
                        f"u{n}",
                        day + timedelta(5),
                        email_type="reengagement",
                    )
                )
            if rng.random() < (0.5 if country == "BE" else 0.2) - 0.15 * (
                is_treated and plan == "monthly"
            ):
                churn_date = str(day + timedelta(60))
                break
        subscribers.append(
            make_subscriber_row(
                f"u{n}",
                "2023-01-01",
                plan_type=plan,
                country=country,
                churn_date=churn_date,
            )
        )

    subscribers_df = make_subscribers_df(spark, subscribers)
    store = ModelArtifactStore(str(tmp_path))
    scores_df = estimate_uplift(
        subscribers_df,
        build_clean_emails_df(spark, emails),
        build_clean_transactions_df(spark, []),
        as_of,
        store,
        2,
    )
    uplift_by_plan = dict(
        rows_of(
            scores_df.join(subscribers_df, "subscriber_id")
            .groupBy("plan_type")
            .agg(avg("uplift"))
        )
    )
    assert uplift_by_plan == {
        "monthly": pytest.approx(0.15, abs=0.03),
        "annual": pytest.approx(0, abs=0.03),
    }
    holdout_metrics = json.loads((tmp_path / "quality.json").read_text())
    assert (
        holdout_metrics["everyone_effect"]
        > 3 * holdout_metrics["everyone_standard_error"]
    )


def test_uplift_scores_all_current_subscribers_on_edge_case_data(spark, odd_dir):
    scores = predictions.reengagement_uplift(spark, odd_dir).toPandas()
    _, current_subscribers = run_sql(sql_definition("current_subscribers"), odd_dir)
    assert_same_rows(zip(scores.subscriber_id), current_subscribers)
    assert (
        np.isfinite(scores.expected_revenue_saved).all()
        and scores.uplift.between(-1, 1).all()
    )
