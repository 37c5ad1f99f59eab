"""Compare sketches, audit sampling and iterative sigma clipping with exact results."""

import math
import statistics
from collections import Counter
from datetime import date

import pytest

from earnmark.analytics import sketches
from earnmark.audits.outliers import clipped_commission_outliers
from earnmark.audits.sampling import audit_sample, sample_deals
from earnmark.sources.datasets import read_input
from tests.support import fetch_sql_rows, rows_of


@pytest.fixture(params=["medium", "awkward"])
def folder(request, folders):
    return folders[request.param]


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    query = """SELECT region, category, list(commission_amt::DOUBLE ORDER BY commission_amt)
        FROM silver WHERE commission_amt IS NOT NULL GROUP BY ALL"""
    exact = {
        (region, category): values
        for region, category, values in fetch_sql_rows(folder, query)
    }
    estimates = rows_of(sketches.approx_commission_quantiles(spark, folder))
    assert len(estimates) == len(exact)
    for region, category, sale_count, *quantiles in estimates:
        values = exact[region, category]
        assert sale_count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            lower_bound = values[
                max(math.floor((probability - 0.002) * sale_count), 1) - 1
            ]
            upper_bound = values[
                min(math.ceil((probability + 0.002) * sale_count) + 1, sale_count) - 1
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    query = """SELECT grain, date_trunc(grain, date)::DATE, count(*), count(DISTINCT rep_id),
            count(DISTINCT product_id), count(DISTINCT rep_id || chr(1) || product_id)
        FROM sales, unnest(['month', 'quarter', 'year']) grains(grain)
        WHERE date IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = rows_of(sketches.approx_distinct_coverage(spark, folder))
    for estimate, exact in zip(estimates, fetch_sql_rows(folder, query), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_finds_all_heavy_hitters_and_excludes_rare_keys(spark, folder):
    query = """SELECT date_trunc('quarter', date)::DATE AS quarter,
            ['pair', 'rep', 'product', 'all'][1 + grouping(rep_id, product_id)] AS kind,
            rep_id, product_id, count(*)
        FROM sales WHERE date IS NOT NULL GROUP BY quarter, CUBE (rep_id, product_id)
        HAVING (grouping(rep_id) = 1 OR rep_id IS NOT NULL)
           AND (grouping(product_id) = 1 OR product_id IS NOT NULL)"""
    exact = {row[:4]: row[4] for row in fetch_sql_rows(folder, query)}
    quarter_counts = {key[0]: exact.pop(key) for key in list(exact) if key[1] == "all"}
    heavy_hitters = rows_of(sketches.approx_dominant_keys(spark, folder))
    keys = {row[:4] for row in heavy_hitters}
    assert len(keys) == len(heavy_hitters)
    assert keys >= {
        key for key, count in exact.items() if count >= 0.002 * quarter_counts[key[0]]
    }
    for *key, quarter_sales, estimate in heavy_hitters:
        assert quarter_sales == quarter_counts[key[0]]
        assert (
            exact[tuple(key)]
            >= 0.001 * quarter_sales
            >= abs(estimate - exact[tuple(key)])
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    transactions = spark.range(600_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1001 = 1 THEN 'out' ELSE string(id) END rep_id",
        "'P' AS product_id",
        "1.0D AS amount",
        "DATE '2024-02-01' AS date",
        "'closed' AS status",
    )
    actual = rows_of(sketches.find_dominant_keys(transactions))
    quarter = date(2024, 1, 1)
    assert actual == [
        (quarter, "pair", "just in", "P", 600_000, pytest.approx(1200, abs=600)),
        (quarter, "product", None, "P", 600_000, 600_000),
        (quarter, "rep", "just in", None, 600_000, pytest.approx(1200, abs=600)),
    ]


def test_audit_sample_is_uniform_within_each_month(spark, folder):
    query = """SELECT month, txn_id, sum(amount)::DOUBLE, rank() OVER (PARTITION BY month ORDER BY txn_id)
        FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM sales)
        WHERE txn_id IS NOT NULL AND month IS NOT NULL GROUP BY month, txn_id"""
    deals = {row[:2]: row[2:] for row in fetch_sql_rows(folder, query)}
    stratum_sizes = Counter(month for month, _ in deals)
    sample = rows_of(audit_sample(spark, folder))
    assert len({row[:2] for row in sample}) == len(sample)
    assert Counter(row[0] for row in sample) == {
        month: min(50, n) for month, n in stratum_sizes.items()
    }
    for month, txn_id, *metrics in sample:
        stratum_size = stratum_sizes[month]
        assert metrics == [
            pytest.approx(deals[month, txn_id][0]),
            stratum_size,
            stratum_size / min(50, stratum_size),
        ]
    percentile_ranks = [
        (deals[row[:2]][1] - 0.5) / stratum_sizes[row[0]] for row in sample
    ]
    assert 0.44 < statistics.mean(percentile_ranks) < 0.56


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, folders):
    transactions = read_input(spark, folders["small"], "sales_transactions")
    shuffled_duplicates_df = transactions.union(transactions).repartition(5)
    baseline_sample = rows_of(sample_deals(transactions, 10, seed=1), "txn_id")
    assert (
        rows_of(sample_deals(shuffled_duplicates_df, 10, seed=1), "txn_id")
        == baseline_sample
    )
    assert rows_of(sample_deals(transactions, 10, seed=2), "txn_id") != baseline_sample


def test_sigma_clipping_matches_reference_implementation(spark, folder):
    query = """SELECT rep_id, sum(commission_amt) FROM silver
        WHERE rep_id IS NOT NULL AND commission_amt IS NOT NULL GROUP BY rep_id"""
    inliers = dict(fetch_sql_rows(folder, query))
    expected = dict.fromkeys(inliers)
    for iteration in range(1, len(expected)):
        mean, stddev = statistics.mean(inliers.values()), statistics.stdev(
            inliers.values()
        )
        outliers = {
            rep_id
            for rep_id, total in inliers.items()
            if abs(total - mean) > 3 * stddev
        }
        if not outliers:
            break
        expected |= dict.fromkeys(outliers, iteration)
        inliers = {
            rep_id: total for rep_id, total in inliers.items() if rep_id not in outliers
        }
    clipped_df = clipped_commission_outliers(spark, folder)
    assert any(expected.values())
    assert dict(rows_of(clipped_df, "rep_id", "removed_in_round")) == expected
