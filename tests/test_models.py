"""Test the models against exact solutions, holdout data and injected patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from earnmark.models import (
    accrual,
    anomalies,
    closing,
    forecast,
    prices,
    recommend,
    segments,
)
from earnmark.models.scorecard import SCORECARD
from earnmark.sources.datasets import read_input, read_sales_tables
from tests.support import (
    fetch_sql_rows,
    assert_same_rows,
    make_change,
    create_df,
    product,
    rep,
    rows_of,
    sale,
    create_sales_dfs,
    write_tables,
)

SPLIT_DATE = date(2024, 7, 1)


def read_scorecard_row(lake):
    return lake.table(SCORECARD).read().first()


def copy_with_transforms(source_dir: str, target_dir: Path, **transforms) -> str:
    """Copy a data folder, applying row-level transforms keyed by table name."""
    tables = {}
    for name in ("sales_transactions", "sales_reps", "products", "txn_changes"):
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        tables[name] = [
            tuple(row.values()) for row in map(transforms.get(name, dict), rows)
        ]
    return write_tables(target_dir, **tables)


def make_sales_rewriter(start_date: date):
    def rewrite(row: dict) -> dict:
        is_holdout = row["date"] is not None and row["date"] >= start_date
        return row | {"amount": 7.0} if is_holdout else row

    return rewrite


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_price_effects_match_closed_form_solution(spark, folders, data):
    query = """SELECT rep_id, product_id, ln(amount) FROM sales
        WHERE amount > 0 AND rep_id IS NOT NULL AND product_id IS NOT NULL"""
    sales = fetch_sql_rows(folders[data], query)
    counts = Counter(key for row in sales for key in zip(("rep", "product"), row))
    feature_index = {key: index for index, key in enumerate(counts)}
    mean = np.mean([row[2] for row in sales])
    matrix = 10 * np.eye(len(feature_index))
    target = np.zeros(len(feature_index))
    for rep_id, product_id, log_amount in sales:
        indices = [feature_index["rep", rep_id], feature_index["product", product_id]]
        matrix[np.ix_(indices, indices)] += 1
        target[indices] += log_amount - mean
    expected = dict(zip(feature_index, np.exp(np.linalg.solve(matrix, target))))

    fitted = rows_of(prices.rep_price_effects(spark, folders[data]))
    assert {row[:2]: row[2] for row in fitted} == counts
    assert {row[:2]: row[3] for row in fitted} == pytest.approx(expected, rel=0.005)


def test_amount_model_beats_constant_baseline_without_leakage(
    spark, lake, folders, tmp_path
):
    scored_df = prices.expected_amount_model(spark, folders["small"], lake.root)
    holdout_query = f"SELECT txn_id, rep_id, product_id, date, amount::DOUBLE FROM sales WHERE date >= '{SPLIT_DATE}'"
    assert_same_rows(
        rows_of(scored_df.drop("expected_amount")),
        fetch_sql_rows(folders["small"], holdout_query),
    )

    train_mean_query = (
        f"SELECT avg(ln(amount)) FROM sales WHERE amount > 0 AND date < '{SPLIT_DATE}'"
    )
    ((mean,),) = fetch_sql_rows(folders["small"], train_mean_query)
    actual, predicted = np.log(
        rows_of(scored_df.filter("amount > 0"), "amount", "expected_amount")
    ).T
    errors = np.abs(actual - predicted).mean(), np.abs(actual - mean).mean()
    assert errors[0] <= 0.8 * errors[1]
    assert (
        read_scorecard_row(lake).value,
        read_scorecard_row(lake).baseline,
    ) == pytest.approx(errors)
    assert all(
        0 < value < math.inf for (value,) in rows_of(scored_df, "expected_amount")
    )

    modified_folder = copy_with_transforms(
        folders["small"], tmp_path, sales_transactions=make_sales_rewriter(SPLIT_DATE)
    )
    rescored_df = prices.expected_amount_model(spark, modified_folder)
    assert_same_rows(
        rows_of(rescored_df.drop("amount")), rows_of(scored_df.drop("amount"))
    )


def test_amount_model_does_not_rescan_pairs_each_iteration(
    spark, folders, stored_steps
):
    prices.expected_amount_model(spark, folders["small"])
    iterations = [step for step in stored_steps if "image" in step.columns]
    assert iterations and not any(
        step.files_read & stored_steps[0].files_written for step in iterations
    )


def test_close_model_meets_holdout_auc_threshold_without_leakage(
    spark, lake, folders, tmp_path
):
    query = f"""SELECT txn_id, CASE WHEN op = 'delete' THEN 0 WHEN c.status = 'closed' THEN 1 END
        FROM (SELECT txn_id FROM sales_transactions WHERE status = 'pending' AND txn_id IS NOT NULL
              GROUP BY txn_id HAVING min(date) >= '{SPLIT_DATE}')
        LEFT JOIN newest_changes c USING (txn_id)"""
    outcomes = dict(fetch_sql_rows(folders["medium"], query))
    scores = rows_of(closing.deal_close_model(spark, folders["medium"], lake.root))
    assert [row[0] for row in scores] == sorted(outcomes)
    assert all(0 <= row[2] <= 1 for row in scores)
    won_scores, lost_scores = (
        [row[2] for row in scores if outcomes[row[0]] == label] for label in (1, 0)
    )
    auc = (np.sign(np.subtract.outer(won_scores, lost_scores)).mean() + 1) / 2
    assert auc >= 0.7 and read_scorecard_row(lake).value == pytest.approx(
        auc, abs=0.005
    )

    def mark_holdout_deals_lost(row: dict) -> dict:
        return (
            row | {"op": "delete"} if row["changed_at"] >= datetime(2024, 7, 1) else row
        )

    modified_folder = copy_with_transforms(
        folders["medium"], tmp_path, txn_changes=mark_holdout_deals_lost
    )
    rescored = rows_of(closing.deal_close_model(spark, modified_folder))
    assert [row[2] for row in rescored] == pytest.approx([row[2] for row in scores])


def test_expected_commission_approximates_actuals_for_resolved_deals(
    spark, lake, folders
):
    closing.deal_close_model(spark, folders["medium"], lake.root)
    outcomes_df = closing.deal_outcomes(
        read_input(spark, folders["medium"], "txn_changes")
    )
    resolved_df = (
        lake.table(closing.WIN_PROBABILITIES).read().join(outcomes_df, "txn_id")
    )
    tables = read_sales_tables(spark, folders["medium"])
    predicted, actual = (
        np.array(
            rows_of(
                accrual.compute_expected_commission(*tables, probabilities_df),
                "expected_commission",
                "deviation",
            )
        )
        for probabilities_df in (
            resolved_df,
            resolved_df.withColumn("win_probability", resolved_df.won),
        )
    )
    stddev = np.linalg.norm(predicted[:, 1])
    actual_total = actual[:, 0].sum()
    assert abs(predicted[:, 0].sum() - actual_total) < 3 * stddev < 0.25 * actual_total


def test_expected_commission_matches_manual_calculation(spark):
    deals = [
        sale(txn_id, amount=amount, status="pending")
        for txn_id, amount in zip("AAB", (375, 375, 500))
    ]
    probabilities_df = create_df(
        spark, [("A", 0.5), ("B", 0.5)], "txn_id string, win_probability double"
    )
    result_df = accrual.compute_expected_commission(
        *create_sales_dfs(spark, deals), probabilities_df
    )
    assert rows_of(result_df) == [("SUR", date(2024, 1, 1), 2, 1, 14, 7, 5)]


def test_only_open_deals_accrue_commission(spark, tmp_path):
    deal = {"day": date(2024, 9, 2), "status": "pending"}
    changes = [
        make_change(1, "delete", "lost", datetime(2024, 9, 10)),
        make_change(2, "update", "won", datetime(2024, 9, 20), day=deal["day"]),
        make_change(3, "insert", "opened", datetime(2024, 9, 2), amount=1000.0, **deal),
    ]
    sales = [sale(txn_id, **deal) for txn_id in ("lost", "won", "open")]
    folder = write_tables(
        tmp_path,
        sales_transactions=sales,
        txn_changes=changes,
        sales_reps=[rep()],
        products=[product()],
    )
    for as_of, expected in ((None, (2, 17.6)), ("2024-09-19", (3, 19.2))):
        forecast_df = accrual.commission_due_forecast(spark, folder, as_of=as_of)
        assert rows_of(forecast_df, "deals", "potential_commission") == [expected]


def test_high_volume_account_with_small_anomaly_ranks_first(spark):
    rng = np.random.default_rng(1)
    rows = [
        (f"R{n}", 400, 0.0, 0.1, *(rng.binomial(400, 0.04, 3) / 400), 1)
        for n in range(2000)
    ]
    rate_fields = ", ".join(f"{name} double" for name in anomalies.RATES)
    schema = f"rep_id string, sales long, deal_size double, size_variance double, {rate_fields}, peer_rate int"
    features_df = create_df(
        spark, [*rows, ("house", 200_000, 0.0, 0.1, 0.04, 0.06, 0.04, 1)], schema
    )
    ranking_df = anomalies.rank_anomalous_reps(
        features_df, anomalies.fit_peer_baselines(features_df)
    )
    assert rows_of(ranking_df.filter("position = 1"), "rep_id", "main_signal") == [
        ("house", "refund_rate")
    ]


def test_segmentation_logs_non_convergence_at_max_iterations(spark, folders, caplog):
    segments.rep_segments(spark, folders["small"], max_iterations=1)
    assert "had not converged after 1 iterations" in caplog.text


def test_win_probability_defaults_to_half_without_negative_examples(spark, tmp_path):
    deals = [
        sale("old", status="pending"),
        sale("new", None, None, None, SPLIT_DATE, "pending"),
    ]
    folder = write_tables(
        tmp_path,
        sales_transactions=deals,
        txn_changes=[make_change(1, "update", "old")],
    )
    assert rows_of(closing.deal_close_model(spark, folder)) == [
        ("new", SPLIT_DATE, 0.5)
    ]


def test_forecast_beats_mean_baseline_without_leakage(spark, lake, folders, tmp_path):
    query = """SELECT region, date, coalesce(sum(amount), 0)::DOUBLE
        FROM sales JOIN (SELECT DISTINCT rep_id, region FROM sales_reps) USING (rep_id)
        WHERE region IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""
    daily_sales = {row[:2]: row[2] for row in fetch_sql_rows(folders["medium"], query)}
    holdout_start = date(2024, 12, 4)
    means = Counter()
    for (region, day), total in daily_sales.items():
        if day < holdout_start:
            means[region] += total / (holdout_start - date(2023, 1, 1)).days

    forecast_df = forecast.region_sales_forecast(spark, folders["medium"], lake.root)
    rows = rows_of(forecast_df)
    assert len(rows) == 28 * len(means)
    assert all(
        row[2] == pytest.approx(daily_sales.get(row[:2], 0)) and row[3] >= 0
        for row in rows
    )
    model_error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
    baseline_error = sum(abs(actual - means[region]) for region, _, actual, _ in rows)
    assert model_error < 0.7 * baseline_error
    assert (
        read_scorecard_row(lake).value,
        read_scorecard_row(lake).baseline,
    ) == pytest.approx((model_error, baseline_error))

    modified_folder = copy_with_transforms(
        folders["medium"],
        tmp_path,
        sales_transactions=make_sales_rewriter(holdout_start),
    )
    rerun_df = forecast.region_sales_forecast(spark, modified_folder)
    assert_same_rows(
        rows_of(rerun_df.drop("actual_sales")),
        rows_of(forecast_df.drop("actual_sales")),
    )


def test_forecast_is_robust_to_single_day_spike(spark, tmp_path):
    steady_sales = [
        sale(day=date(2023, 1, 1) + timedelta(days=offset)) for offset in range(731)
    ]
    spike_sales = [sale(day=date(2024, 11, 5))] * 365
    folder = write_tables(
        tmp_path, sales_transactions=steady_sales + spike_sales, sales_reps=[rep()]
    )
    predicted = rows_of(forecast.region_sales_forecast(spark, folder), "forecast_sales")
    assert predicted == [(pytest.approx(100, rel=0.03),)] * 28


def test_segments_are_compact_and_deterministic(spark, lake, folders):
    transactions_df = read_input(spark, folders["medium"], "sales_transactions")
    rows = rows_of(segments.segment_reps(transactions_df, lake))
    query = """SELECT rep_id, count(*), avg(ln(amount)), avg((status = 'closed')::INT)
        FROM sales_transactions
        WHERE status IN ('closed', 'pending') AND amount > 0 AND rep_id IS NOT NULL
        GROUP BY rep_id HAVING count(*) >= 10"""
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(folders["medium"], query)
    )

    points = np.array([(math.log(row[1]), row[2], row[3]) for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()

    saved_model = [
        row.asDict() for row in lake.table(segments.SEGMENT_MODEL).read().collect()
    ]
    reassigned_df = segments.assign_segments(
        segments.build_rep_features(transactions_df), saved_model
    )
    rerun_df = segments.segment_reps(transactions_df.repartition(5), lake)
    assert_same_rows(rows_of(reassigned_df), rows)
    assert_same_rows(rows_of(rerun_df), rows)


def test_identical_reps_share_one_segment(spark, tmp_path):
    folder = write_tables(
        tmp_path, sales_transactions=[sale(rep_id="A"), sale(rep_id="B")] * 10
    )
    assert rows_of(segments.rep_segments(spark, folder), "rep_id", "segment") == [
        ("A", 0),
        ("B", 0),
    ]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_recommendations_return_top_k_unsold_products_and_record_hits(
    spark, lake, folders, monkeypatch, data
):
    monkeypatch.setattr(recommend, "RANKS_PER_ROW", 7)
    query = f"""SELECT DISTINCT rep_id, product_id, date < '{SPLIT_DATE}' FROM sales
        WHERE rep_id IS NOT NULL AND date IS NOT NULL
          AND product_id IN (SELECT product_id FROM products)"""
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    for rep_id, product_id, is_train in fetch_sql_rows(folders[data], query):
        (train_products if is_train else holdout_products)[rep_id].add(product_id)
    seller_counts = Counter(
        product_id for products in train_products.values() for product_id in products
    )
    by_popularity = sorted(
        seller_counts, key=lambda product_id: (-seller_counts[product_id], product_id)
    )

    recommendations = defaultdict(list)
    for rep_id, *entry in rows_of(
        recommend.product_recommendations(spark, folders[data], lake.root)
    ):
        recommendations[rep_id].append(entry)
    assert set(recommendations) <= set(train_products)
    hits = baseline_hits = 0
    for rep_id, sold_products in train_products.items():
        candidates = [
            product_id
            for product_id in by_popularity
            if product_id not in sold_products
        ]
        ranks, recommended_ids, scores = list(zip(*recommendations[rep_id])) or (
            (),
            (),
            (),
        )
        assert ranks == tuple(range(1, min(5, len(candidates)) + 1))
        assert len(set(recommended_ids) & set(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(holdout_products[rep_id] & set(recommended_ids))
        baseline_hits += len(holdout_products[rep_id] & set(candidates[:5]))
    assert (read_scorecard_row(lake).value, read_scorecard_row(lake).baseline) == (
        hits,
        baseline_hits,
    )
    if data == "medium":
        assert hits > 1.3 * baseline_hits


def test_injected_anomalies_rank_above_rep_with_single_refund(spark, tmp_path):
    rng = random.Random(11)
    rep_ids = [*anomalies.SIGNALS, *(f"R{n}" for n in range(100))]
    sales = [sale("one", "unlucky", amount=-100.0)]
    changes = []
    for rep_id in rep_ids * 80:
        txn_id = f"T{len(sales)}"
        is_month_end, is_refunded, is_cancelled = (
            rng.random() < (0.5 if rep_id == signal else 0.04)
            for signal in anomalies.RATES
        )
        amount = round(rng.lognormvariate(7 if rep_id == "deal_size" else 6, 0.4), 2)
        day = date(2024, 5, 31 if is_month_end else 10)
        sales.append(
            sale(txn_id, rep_id, amount=-amount if is_refunded else amount, day=day)
        )
        if is_cancelled:
            changes.append(make_change(len(sales), "delete", txn_id))
    folder = write_tables(
        tmp_path,
        sales_transactions=sales,
        txn_changes=changes,
        sales_reps=map(rep, [*rep_ids, "unlucky"]),
        products=[product()],
    )
    ranking = rows_of(
        anomalies.rep_anomaly_model(spark, folder), "position", "rep_id", "main_signal"
    )
    assert [row[0] for row in ranking] == list(range(1, len(rep_ids) + 2))
    assert {row[1:] for row in ranking[:4]} == {
        (signal, signal) for signal in anomalies.SIGNALS
    }
