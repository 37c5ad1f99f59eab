"""Tests for reversals, resolution curves and tier changes on handwritten deal and rep records."""

from datetime import date, datetime

from earnmark.audits.cutoff import find_reversals
from earnmark.history.promotions import find_tier_changes
from earnmark.history.resolution import compute_deal_durations
from earnmark.schemas import CHANGES, REP_REVISIONS, TRANSACTIONS
from tests.support import make_change, create_df, rep, rows_of, sale

LATE = datetime(2024, 3, 29)
UNDONE = datetime(2024, 4, 3)


def test_reversal_requires_late_close_still_in_effect_at_quarter_end(spark):
    sales = [
        sale("booked late", day=LATE.date()),
        sale("pushed to closed", status="pending"),
        sale("only repriced"),
        sale("reopened in time", day=LATE.date()),
    ]
    changes = [
        make_change(1, "update", "pushed to closed", LATE),
        make_change(2, "update", "only repriced", LATE, amount=5.0),
        make_change(3, "update", "reopened in time", LATE, status="pending"),
        make_change(4, "insert", "new in the feed", LATE),
    ]
    txn_ids = [row[0] for row in sales] + ["new in the feed"]
    changes += [
        make_change(10 + n, "delete", txn_id, UNDONE)
        for n, txn_id in enumerate(txn_ids)
    ]
    reversals_df = find_reversals(
        create_df(spark, sales, TRANSACTIONS), create_df(spark, changes, CHANGES), 7, 30
    )
    assert rows_of(reversals_df, "txn_id", "date", "undone_on") == [
        (txn_id, LATE.date(), UNDONE.date())
        for txn_id in ("booked late", "new in the feed", "pushed to closed")
    ]


def test_durations_cover_deals_from_both_change_feed_and_base_table(spark):
    sales = create_df(spark, [sale("table", status="pending")], TRANSACTIONS)
    changes = [
        make_change(1, "insert", "feed", status="pending"),
        make_change(2, "update", "feed", datetime(2024, 1, 23)),
    ]
    durations_df = compute_deal_durations(
        sales, create_df(spark, changes, CHANGES), "2024-01-31"
    )
    assert rows_of(durations_df, "txn_id", "week", "won") == [
        ("feed", 2, True),
        ("table", 3, None),
    ]


def test_tier_changes_ignore_formatting_variants_and_missing_values(spark):
    tiers = ["Mid", "Mid ", "", "mid", None, "SENIOR"]
    revisions = [
        (n, *rep(tier=tier), date(2024, n + 1, 1)) for n, tier in enumerate(tiers)
    ]
    assert rows_of(find_tier_changes(create_df(spark, revisions, REP_REVISIONS))) == [
        ("R1", date(2024, 6, 1), "Mid", "Senior")
    ]
