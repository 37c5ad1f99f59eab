"""Tests for the standard data quality checks and the quality gates that use them."""

from datetime import date
from decimal import Decimal

import pytest

from earnmark.errors import MissingInputError
from earnmark.operators.checks import (
    CHECKS_PER_SCAN,
    evaluate,
    build_silver_checks,
    with_failed_checks,
)
from earnmark.plans import quality
from earnmark.plans.rules import apply_rules
from earnmark.plans.transform import write_silver
from earnmark.schemas import QUALITY_RULES
from tests.support import create_df, rows_of, sale, create_sales_dfs

SCHEMA = """note string, txn_id string, rep_id string, product_id string, tier string,
    amount decimal(12,2), commission_rate decimal(8,4), commission_amt decimal(27,9)"""
VALID_FIELDS = {"rep_id": "R", "product_id": "P", "tier": "Mid"}
VALID_FIELDS |= {
    "amount": Decimal(20_000),
    "rate": Decimal("0.04"),
    "commission": Decimal(1),
}

# Each case pairs field overrides for a valid row with the IDs of the checks expected to fail.
VIOLATION_CASES = [
    ({}, ""),
    ({"rep_id": None}, "1"),
    ({"product_id": None}, "2"),
    ({"amount": None}, "3,8"),
    ({"commission": None}, "4,8"),
    ({"amount": None, "commission": None}, "3,4"),
    ({"rate": Decimal("0.0801")}, "5"),
    (
        {
            "rate": Decimal("0.08"),
            "amount": Decimal(100_000),
            "commission": Decimal(10_000),
        },
        "",
    ),
    ({"amount": Decimal("100000.01")}, "6"),
    ({"tier": "Lead"}, "7"),
    ({"tier": None, "txn_id": None}, ""),
    ({"txn_id": None}, ""),
    ({"amount": Decimal(0), "commission": Decimal(0)}, "8"),
    ({"txn_id": "twice"}, "9"),
    (
        {"txn_id": "twice", "amount": Decimal(-1), "commission": Decimal("-0.01")},
        "6,8,9,10",
    ),
    ({"commission": Decimal("10000.000000001")}, "10"),
]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def faulty(spark):
    rows = [
        {"note": failed_ids, "txn_id": f"T{n}"} | VALID_FIELDS | overrides
        for n, (overrides, failed_ids) in enumerate(VIOLATION_CASES)
    ]
    return create_df(spark, [tuple(row.values()) for row in rows], SCHEMA)


def store_silver(lake, *sales):
    write_silver(*create_sales_dfs(lake.spark, sales), lake)


def test_each_violation_fails_exactly_the_expected_checks(faulty):
    actual = rows_of(
        with_failed_checks(faulty, build_silver_checks()), "note", "failed_checks"
    )
    assert actual == sorted(
        (failed_ids, failed_ids) for _, failed_ids in VIOLATION_CASES
    )


def test_evaluate_counts_failures_per_check(faulty):
    results = {
        row.check_id: row for row in evaluate(faulty, build_silver_checks()).collect()
    }
    for check_id in range(1, 11):
        expected = sum(
            str(check_id) in failed_ids.split(",") for _, failed_ids in VIOLATION_CASES
        )
        assert (results[check_id].unexpected_count, results[check_id].success) == (
            expected,
            False,
        )
    assert results[9].missing_count == 2
    assert results[9].unexpected_percent == pytest.approx(
        100 * 2 / (len(VIOLATION_CASES) - 2)
    )


def test_invalid_rules_are_reported_when_no_rule_is_valid(spark, faulty):
    rules = create_df(
        spark, [(1, "not_null", "currency", None, None, None, None)], QUALITY_RULES
    )
    assert rows_of(apply_rules(faulty, rules)) == [(1, "invalid", None)]


def test_check_table_raises_when_silver_is_missing(lake):
    with pytest.raises(MissingInputError, match="sales_enriched"):
        quality.check_table(lake.silver, lake)


def test_failed_validation_preserves_existing_gold(lake):
    store_silver(lake, sale())
    assert quality.publish_if_sound(lake.silver, lake).success
    store_silver(lake, sale(), sale(amount=7.0))
    assert not quality.publish_if_sound(lake.silver, lake).success
    assert rows_of(lake.gold.read(), "total_sales") == [(100,)]
    validation_log_df = lake.table(quality.VERDICT_LOG).read()
    assert rows_of(
        validation_log_df, "table_version", "successful", "failed_checks"
    ) == [
        (1, 10, []),
        (2, 9, ["9: txn_id is unique"]),
    ]


def test_union_of_clean_and_quarantined_rows_equals_silver(lake):
    store_silver(
        lake, sale("A"), sale("B"), sale("B"), sale(None), sale("C", product_id=None)
    )
    assert list(quality.quarantine_silver(lake).values()) == [2, 3]
    clean_df = lake.table(quality.CLEAN_SILVER).read()
    quarantined_df = lake.table(quality.QUARANTINED_SALES).read().drop("failed_checks")
    assert rows_of(clean_df.unionByName(quarantined_df)) == rows_of(lake.silver.read())


def test_month_failing_validation_keeps_previously_published_rows(lake):
    store_silver(
        lake, sale("A", day=JANUARY), sale("B", day=FEBRUARY), sale("C", day=None)
    )
    quality.publish_sound_months(lake)
    store_silver(
        lake, sale("A", amount=-5.0, day=JANUARY), sale("B", amount=70.0, day=FEBRUARY)
    )
    validation_df = quality.publish_sound_months(lake)
    assert rows_of(validation_df) == [
        (JANUARY, 1, 1, 3, False),
        (FEBRUARY, 1, 0, 0, True),
    ]
    published_df = lake.monthly(quality.MONTHLY_GOLD).read()
    assert rows_of(published_df, "month", "total_sales") == [
        (JANUARY, 100),
        (FEBRUARY, 70),
    ]


def test_suite_exceeding_checks_per_scan_is_fully_evaluated(spark):
    rules = [
        (bound, "between", "id", None, None, float(bound), None)
        for bound in range(CHECKS_PER_SCAN + 30)
    ]
    results_df = apply_rules(spark.range(250), create_df(spark, rules, QUALITY_RULES))
    assert rows_of(results_df, "rule_id", "unexpected_count") == [
        (rule[0], 249 - rule[0]) for rule in rules
    ]
