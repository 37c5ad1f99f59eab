"""Test draws, overrides, splits and finance views against hand-calculated results."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from earnmark.analytics import accounting
from earnmark.analytics.price_index import category_price_index
from earnmark.analytics.statements import draw_balances
from earnmark.analytics.teams import manager_overrides
from earnmark.audits.cutoff import quarter_end_reversals
from earnmark.history.promotions import tier_change_effects
from earnmark.history.reserve import clawback_reserve
from earnmark.history.resolution import deal_resolution_curve
from earnmark.history.splits import split_credits
from tests.support import (
    DAY,
    NOON,
    make_change,
    product,
    rep,
    rows_of,
    sale,
    write_tables,
)

# With this margin and the Senior rate, commission is exactly 10% of the sale amount.
TENTH = 1.25


def month(month_num: int, year: int = 2024) -> date:
    return date(year, month_num, 1)


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes a data folder, defaulting to reps A to D and one product."""
    reps = [rep(rep_id) for rep_id in "ABCD"]
    products = [product(margin_pct=TENTH)]
    return partial(write_tables, tmp_path, sales_reps=reps, products=products)


def earning(commission: float, rep_id="A", day=DAY, txn_id="T1") -> tuple:
    return sale(txn_id, rep_id, amount=round(commission * 10.0, 2), day=day)


def test_draw_is_recovered_only_from_later_months(spark, tables):
    commission_by_month = {1: 500, 2: 50, 4: 300, 5: 600}
    sales = [
        earning(commission, day=month(month_num))
        for month_num, commission in commission_by_month.items()
    ]
    folder = tables(sales_transactions=[*sales, earning(1, "unknown")])
    assert rows_of(draw_balances(spark, folder).drop("rep_id")) == [
        (month(1), 500, 0, 0, 500, 0),
        (month(2), 50, 150, 0, 200, 150),
        (month(3), 0, 200, 0, 200, 350),
        (month(4), 300, 0, 100, 200, 250),
        (month(5), 600, 0, 250, 350, 0),
    ]


def test_override_is_paid_once_in_cyclic_hierarchy(spark, tables):
    folder = tables(
        sales_transactions=[earning(100, "A"), earning(1000, "C"), earning(7, "D")],
        reporting_lines=[
            ("A", "B"),
            ("B", "A"),
            ("C", "left"),
            ("left", "A"),
            ("D", "D"),
        ],
    )
    assert rows_of(
        manager_overrides(spark, folder), "manager_id", "level", "override"
    ) == [
        ("A", 2, 50),
        ("B", 1, 10),
        ("B", 3, 20),
    ]


def test_split_assigns_rounding_remainder_to_last_owner(spark, tables):
    owners = enumerate("BABC")
    folder = tables(
        sales_transactions=[earning(5), earning(9, "D", txn_id="alone")],
        txn_changes=[
            make_change(n, "update", rep_id=rep_id, amount=1000.0)
            for n, rep_id in owners
        ],
    )
    assert rows_of(split_credits(spark, folder)) == [
        ("A", 1, 0, 33.33, 33.33),
        ("B", 1, 0, 33.33, 33.33),
        ("C", 1, 100, 33.34, -66.66),
    ]


def test_amortization_balance_ends_at_exactly_zero(spark, tables):
    folder = tables(
        sales_transactions=[earning(100, day=month(1)), earning(-10, day=month(2))]
    )
    schedule_df = accounting.commission_amortization(spark, folder, {"Software": 3})
    assert rows_of(schedule_df.drop("region", "category")) == [
        (month(1), 100, 33.33, 66.67),
        (month(2), -10, 30, 26.67),
        (month(3), 0, 30.01, -3.34),
        (month(4), 0, -3.34, 0),
    ]


def test_variance_bridge_isolates_effect_of_each_factor(spark, tables):
    current_year_sales = [sale(rep_id="junior", product_id="rich", amount=1500.0)] * 2
    folder = tables(
        sales_transactions=[
            earning(1, day=month(1, 2021)),
            earning(100, day=month(2, 2023)),
            *current_year_sales,
        ],
        sales_reps=[rep("A"), rep("junior", tier="Junior")],
        products=[product(margin_pct=TENTH), product("rich", margin_pct=1.5)],
    )
    bridge_df = accounting.commission_variance_bridge(spark, folder)
    assert rows_of(bridge_df) == [("SUR", month(1), 100, 100, 100, 60, -180, 180)]


@pytest.mark.parametrize(
    ("pay", "expected"),
    [((5, 5, 5, 5), (0, 0.25, 2)), ((70, 10, 10, 10), (0.45, 0.7, 1))],
)
def test_concentration_of_equal_and_unequal_pay(spark, tables, pay, expected):
    concentration_df = accounting.pay_concentration(
        spark, tables(sales_transactions=map(earning, pay, "ABCD"))
    )
    assert rows_of(concentration_df, "gini", "top_10_share", "reps_for_half") == [
        expected
    ]


def test_reserve_applies_historical_clawback_rates_to_recent_months(spark, tables):
    def make_cancellation(change_id: int, txn_id: str, month_num: int) -> tuple:
        return make_change(change_id, "delete", txn_id, datetime(2024, month_num, 20))

    sales = {
        "kept": (70, 1),
        "soon": (20, 1),
        "late": (10, 1),
        "feb": (100, 2),
        "mar": (50, 3),
    }
    folder = tables(
        sales_transactions=[
            earning(commission, day=month(month_num), txn_id=txn_id)
            for txn_id, (commission, month_num) in sales.items()
        ],
        txn_changes=[
            make_cancellation(1, "soon", 2),
            make_cancellation(2, "late", 3),
            make_cancellation(3, "mar", 4),
        ],
    )
    assert rows_of(clawback_reserve(spark, folder, last_month="2024-03")) == [
        (month(1), 100, -30, 0),
        (month(2), 100, 0, pytest.approx(10)),
        (month(3), 50, 0, pytest.approx(10)),
    ]


def test_quarter_end_reversals_include_only_sales_within_cutoff_windows(spark, tables):
    sale_days = {
        "edge": 25,
        "early": 24,
        "slow": 31,
        "same quarter": 30,
        "repriced": 31,
    }
    folder = tables(
        sales_transactions=[
            sale(txn_id, day=date(2024, 3, day)) for txn_id, day in sale_days.items()
        ],
        txn_changes=[
            make_change(
                1, "update", "edge", datetime(2024, 4, 30, 23), status="pending"
            ),
            make_change(2, "delete", "edge", datetime(2024, 4, 2)),
            make_change(3, "delete", "early", datetime(2024, 4, 1)),
            make_change(4, "delete", "slow", datetime(2024, 5, 1)),
            make_change(5, "delete", "same quarter", datetime(2024, 3, 31)),
            make_change(6, "update", "repriced", datetime(2024, 4, 1), amount=1.0),
        ],
    )
    reversals_df = quarter_end_reversals(spark, folder)
    assert rows_of(reversals_df, "txn_id", "undone_on", "reversal") == [
        ("edge", date(2024, 4, 30), "reopened")
    ]


def test_resolution_curve_accounts_for_right_censored_deals(spark, tables):
    open_dates = {
        "won": DAY,
        "lost": DAY,
        "young": DAY + timedelta(days=29),
        "quick": DAY,
    }
    folder = tables(
        sales_transactions=[
            sale(txn_id, "A", day=day, status="pending")
            for txn_id, day in open_dates.items()
        ],
        txn_changes=[
            make_change(1, "update", "quick"),
            make_change(2, "update", "won", NOON + timedelta(days=7)),
            make_change(3, "delete", "lost", NOON + timedelta(days=14)),
            make_change(4, "delete", "young", NOON + timedelta(days=31)),
        ],
    )
    curve_df = deal_resolution_curve(spark, folder, as_of=str(DAY + timedelta(days=30)))
    assert rows_of(curve_df.drop("tier")) == [
        (1, 4, 1, 0, 0.25, 0, 0.75),
        (2, 2, 1, 0, 0.625, 0, 0.375),
        (3, 1, 0, 1, 0.625, 0.375, 0),
    ]


def test_tier_change_effects_count_only_sales_in_pre_and_post_windows(spark, tables):
    amount_by_offset = {-91: 1000.0, -90: 10.0, -1: 30.0, 0: 20.0, 89: 40.0, 90: 1000.0}
    revisions = [
        ("Mid", month(1, 2023)),
        ("Junior", DAY),
        ("Senior", DAY),
        ("Mid", month(12)),
    ]
    folder = tables(
        sales_transactions=[
            sale(rep_id="A", amount=amount, day=DAY + timedelta(days=offset))
            for offset, amount in amount_by_offset.items()
        ],
        rep_revisions=[
            (n, *rep("A", tier=tier), day) for n, (tier, day) in enumerate(revisions)
        ],
    )
    assert rows_of(tier_change_effects(spark, folder)) == [
        ("Mid", "Senior", 1, 1, 40, 60, 0.5)
    ]


def test_price_index_tracks_prices_independently_of_product_mix(spark, tables):
    def make_sales(
        month_num: int, cheap_qty: int, premium_qty: int, markup: float
    ) -> list[tuple]:
        basket = [("P1", 10.0)] * cheap_qty + [("P2", 1000.0)] * premium_qty
        return [
            sale(product_id=p, amount=price * markup, day=month(month_num))
            for p, price in basket
        ]

    folder = tables(
        sales_transactions=make_sales(1, 9, 1, 1)
        + make_sales(2, 1, 9, 1)
        + make_sales(3, 0, 2, 1.5)
        + make_sales(5, 1, 1, 9),
        products=[product("P1"), product("P2"), product("P2")],
    )
    index_rows = rows_of(
        category_price_index(spark, folder), "month", "matched", "price_index"
    )
    assert index_rows == [
        (month(1), 0, 1),
        (month(2), 2, 1),
        (month(3), 1, 1.5),
        (month(5), 0, 1.5),
    ]
