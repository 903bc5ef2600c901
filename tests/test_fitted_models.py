"""Tests for the invariants of the clustering, hazard factor, open-rate prior and retry policy models."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from subtide.models.clusters import Clustering, cluster_recipients, recipient_features
from subtide.models.hazard import fit_hazard_factors
from subtide.models.retry_policy import recommend_delays, retry_outcomes, trial_outcomes
from subtide.models.smoothing import fit_beta_prior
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
    raw_frame,
    rows_of,
    run_sql,
    make_subscribers_df,
)

AS_OF = date(2025, 3, 1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, data_dir, tmp_path
):
    clustered_df = predictions.engagement_clusters(spark, data_dir, str(tmp_path))
    pdf = clustered_df.toPandas()
    points = np.column_stack(
        [pdf.open_rate, pdf.click_rate, np.log(pdf.emails_received)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.cluster) == set(range(5))
    centroids = np.array(
        [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.97
    assert squared_distances[pdf.index, pdf.cluster].sum() <= 0.45 * (points**2).sum()

    loaded_model = Clustering.load(spark, f"{tmp_path}/models/clusters/model.json")
    reassigned_df = loaded_model.assign(
        recipient_features(Inputs(spark, data_dir).emails)
    )
    assert_same_rows(rows_of(reassigned_df), rows_of(clustered_df))


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_rare_points_form_separate_clusters(spark, tmp_path, kinds):
    volumes = [1] * 300 + [2, 100, 101, 102, 103][: kinds - 1]
    rows = [
        make_email_row(f"e{recipient}-{n}", f"u{recipient}", AS_OF)
        for recipient, volume in enumerate(volumes)
        for n in range(volume)
    ]
    clustered_df = cluster_recipients(
        build_clean_emails_df(spark, rows), f"{tmp_path}/model.json"
    )
    assignments = set(rows_of(clustered_df, "emails_received", "cluster"))
    assert len(assignments) == kinds
    assert {cluster for _, cluster in assignments} == set(range(min(kinds, 5)))


def test_fitted_hazards_match_observed_churn_per_factor_level(spark, data_dir):
    cells_pdf = predictions.hazard_factor_fit(spark, data_dir).toPandas()
    _, observed_rows = run_sql(sql_definition("hazard_exposure"), data_dir)
    assert_same_rows(cells_pdf.iloc[:, :5].itertuples(index=False), observed_rows)
    cells_pdf["expected"] = cells_pdf.fitted_rate * cells_pdf.exposure_months
    for column, factor in [
        ("plan_type", "plan"),
        ("channel_group", "channel"),
        ("is_abroad", "country"),
    ]:
        groups = cells_pdf.groupby(column)
        assert np.allclose(
            groups.expected.sum(), groups.churned.sum(), rtol=1e-5, atol=5e-3
        )
        assert (groups[f"{factor}_factor"].nunique() == 1).all()


def test_fit_recovers_known_hazard_factors(spark):
    def make_segment(num_churned, **overrides):
        churn_dates = [str(AS_OF)] * num_churned + [None] * (100 - num_churned)
        return [
            make_subscriber_row(
                "u", AS_OF - timedelta(30), churn_date=churn_date, **overrides
            )
            for churn_date in churn_dates
        ]

    subscribers = [
        *make_segment(10),
        *make_segment(20, country=None),
        *make_segment(5, acquisition_channel="referral"),
        *make_segment(0, plan_type="annual"),
        *make_segment(50, plan_type="Monthly"),
    ]
    fitted_df = fit_hazard_factors(
        make_subscribers_df(spark, subscribers), AS_OF
    ).orderBy("churned")
    factors = rows_of(fitted_df, "plan_factor", "channel_factor", "country_factor")
    assert np.allclose(
        factors, [(0, 1, 1), (0.1, 0.5, 1), (0.1, 1, 1), (0.1, 1, 2)], rtol=1e-3
    )


def assert_maximizes_likelihood(counts: Counter, alpha: float, beta: float) -> None:
    """Assert that neither a 0.1% perturbation of the prior nor a wide grid search improves the likelihood."""

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(a, b):
        return math.fsum(
            n * (log_beta(a + k, b + sent - k) - log_beta(a, b))
            for (sent, k), n in counts.items()
        )

    perturbed = [
        (alpha * a, beta * b) for a in (0.999, 1, 1.001) for b in (0.999, 1, 1.001)
    ]
    grid = [
        (a, b)
        for a in np.geomspace(0.01, 1000, 11)
        for b in np.geomspace(0.01, 1000, 11)
    ]
    candidates = [
        prior for prior in perturbed + grid if min(prior) >= 0.01 and max(prior) <= 1000
    ]
    assert (
        log_likelihood(alpha, beta)
        >= max(log_likelihood(*prior) for prior in candidates) - 1e-9
    )


def test_smoothed_rates_use_maximum_likelihood_prior(spark, data_dir):
    rows = rows_of(predictions.open_rate_smoothing(spark, data_dir))
    ((alpha, beta),) = {row[3:5] for row in rows}
    assert_maximizes_likelihood(Counter(row[1:3] for row in rows), alpha, beta)
    flag_counts = Counter(
        rows_of(
            Inputs(spark, data_dir).emails.select("subscriber_id", "opened").dropna()
        )
    )
    counts = {
        sub_id: (
            flag_counts[sub_id, True] + flag_counts[sub_id, False],
            flag_counts[sub_id, True],
        )
        for sub_id, _ in flag_counts
    }
    expected = [
        (sub_id, n, k, alpha, beta, (k + alpha) / (n + alpha + beta))
        for sub_id, (n, k) in counts.items()
    ]
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "recipients",
    [
        [(10, 0)] * 5,
        [(10, 10)] * 5,
        [(10, 0), (10, 10)] * 5,
        [(100, 30)] * 20,
        [(100, 80)] * 20,
        [(1, 0), (1, 1), (1, 1)],
        [(5_000 + n, 500 + 37 * n % 3_000) for n in range(200)]
        + [(2_000_000, 900_000)],
    ],
    ids=[
        "nobody",
        "everybody",
        "all or nothing",
        "alike low",
        "alike high",
        "one email each",
        "very many",
    ],
)
def test_beta_prior_fit_handles_edge_cases(spark, recipients):
    alpha, beta = fit_beta_prior(
        spark.createDataFrame(recipients, "tracked_emails long, opens long")
    )
    assert_maximizes_likelihood(Counter(recipients), alpha, beta)


def test_retry_policy_learns_backoff_without_overfitting_small_samples(spark):
    rng, rows = random.Random(9), []

    def add_retry_chain(method, *retries):
        subscriber_id = f"u{len(rows)}"
        day = date(2024, 1, 1)
        rows.append(
            make_payment_row(
                f"x{len(rows)}",
                subscriber_id,
                day,
                10,
                status="failed",
                payment_method=method,
            )
        )
        for delay, success_rate in retries:
            day = day + timedelta(delay)
            status = "success" if rng.random() < success_rate else "failed"
            rows.append(
                make_payment_row(
                    f"x{len(rows)}",
                    subscriber_id,
                    day,
                    10,
                    status=status,
                    payment_method=method,
                    is_retry="True",
                )
            )
            if status == "success":
                break

    for _ in range(200):
        add_retry_chain("card", (3, 0.4), (3, 0.2))
        add_retry_chain("card", (3, 0.4), (3, 0.2))
        add_retry_chain("card", (1, 0.2), (7, 0.7))
        add_retry_chain("sepa", (3, 0.8))
        add_retry_chain("wallet", (3, 0.1))
    for _ in range(3):
        add_retry_chain("sepa", (10, 1.0))
        add_retry_chain("sepa", (40, 1.0))
        add_retry_chain("wallet", (14, 1.0))
    for _ in range(80):
        add_retry_chain("wire", (16, 1.0))
        add_retry_chain("wire", (3, 0.2))
        add_retry_chain("wire", (3, 0.0), (3, 0.0), (3, 0.0), (3, 0.1))
        add_retry_chain("wire", (3, 0.0), (3, 0.0), (3, 0.0), (30, 0.9))

    outcomes_df = retry_outcomes(build_clean_transactions_df(spark, rows + rows[:50]))
    policy_df = recommend_delays(outcomes_df).orderBy("payment_method", "attempt")
    assert rows_of(
        policy_df,
        "payment_method",
        "attempt",
        "usual_delay_days",
        "recommended_delay_days",
    ) == [
        ("card", 1, 3, 3),
        ("card", 2, 3, 7),
        ("sepa", 1, 3, 3),
        ("wallet", 1, 3, 3),
        ("wire", 1, 3, 16),
        ("wire", 2, 3, 3),
        ("wire", 3, 3, 3),
        ("wire", 4, 3, 30),
    ]
    (
        (_, first_retry_gain),
        (second_retry_count, second_retry_gain),
        (sepa_retry_count, _),
        *_,
    ) = rows_of(policy_df, "retries", "expected_gain")
    assert (
        first_retry_gain == 0
        and 0.3 < second_retry_gain / (10 * second_retry_count) < 0.5
        and sepa_retry_count == 206
    )


def test_trial_attempts_are_grouped_by_charge_id(spark):
    attempts = [
        (1, "2024-01-01", "failed"),
        (1, "2024-01-25", "SUCCESS"),
        (1, "2024/1/3", "failed"),
        (2, "2024-01-01", "failed"),
        (2, "2024-01-03", "success"),
        (3, "2024-01-01", "failed"),
        (3, "soon", "failed"),
        (3, "2024-01-09", "success"),
    ]
    defaults = {"amount": "9.90", "payment_method": "card"}
    rows = [
        {
            "attempt_id": attempt_id,
            "charge_id": charge_id,
            "transaction_date": day,
            "status": status,
            **defaults,
        }
        for attempt_id, (charge_id, day, status) in enumerate(attempts)
    ]
    outcomes_df = trial_outcomes(raw_frame(spark, "retry_trial", rows * 2))
    assert sorted(rows_of(outcomes_df)) == [
        ("card", 1, 2, 2, 1, 19.8),
        ("card", 2, 22, 1, 1, 9.9),
    ]


def test_retry_policy_never_lowers_recovery_rate(spark, data_dir):
    policy_pdf = predictions.retry_timing_policy(spark, data_dir).toPandas()
    assert (
        len(policy_pdf)
        and (
            policy_pdf.recommended_recovery_rate >= policy_pdf.usual_recovery_rate
        ).all()
    )
    assert (policy_pdf.expected_gain >= 0).all()
