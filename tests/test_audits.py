"""Tests for the audits on small tables with injected data quality issues. Misspellings are synthetic."""

from datetime import date

from earnmark.audits.catalog_entries import catalog_repairs
from earnmark.audits.completeness import booking_delays
from earnmark.audits.duplicates import double_booked_sales
from earnmark.audits.handovers import deal_handover_networks
from earnmark.audits.master_data import rep_namesakes
from tests.support import make_change, product, rep, rows_of, sale, write_tables


def test_catalog_repairs_quantify_percentage_margin_error_and_fix_category_typo(
    spark, tmp_path
):
    catalog = [
        product("P1", margin_pct=27.5),
        product("P2", category=" sofware"),
        product("P3", category="Groceries", margin_pct=1.0),
        product("P4", category=None, margin_pct=None),
    ]
    sales = [sale(), sale(rep_id="unknown"), sale(product_id="P2")]
    folder = write_tables(
        tmp_path, sales_transactions=sales, sales_reps=[rep()], products=catalog
    )
    assert rows_of(
        catalog_repairs(spark, folder).drop("category", "margin_pct", "copies")
    ) == [
        ("P1", None, 0.275, 2, 326.7),
        ("P2", "Software", None, 1, 0),
    ]


def test_deal_is_late_when_adjacent_txn_ids_were_booked_after_month_close(
    spark, tmp_path
):
    days = [date(2024, 2, 5)] * 50 + [date(2024, 2, 6)] * 50
    days[7], days[57], days[58] = date(2024, 1, 3), date(2024, 1, 31), date(2030, 1, 1)
    sales = [sale(f"TXN{index:010d}", day=day) for index, day in enumerate(days)]
    assert rows_of(
        booking_delays(spark, write_tables(tmp_path, sales_transactions=sales))
    ) == [
        (date(2024, 1, 1), 2, 1, 100, 33),
        (date(2024, 2, 1), 97, 0, 0, 0),
        (date(2030, 1, 1), 1, 0, 0, 0),
    ]


def test_same_name_rep_matching_requires_distinct_ids_and_is_null_safe(spark, tmp_path):
    reps = [rep("R1", region=None), rep("R2", region=None), rep("R3"), rep("R3")]
    folder = write_tables(
        tmp_path, sales_transactions=[sale(rep_id="R2")], sales_reps=reps
    )
    actual = rows_of(
        rep_namesakes(spark, folder),
        "rep_id",
        "first_id",
        "own_sales",
        "combined_sales",
    )
    assert actual == [("R1", "R1", 0, 100), ("R2", "R1", 100, 100)]


def test_handover_networks_group_connected_reps_and_detect_reciprocal_handovers(
    spark, tmp_path
):
    owner_history = {"T1": "ABA", "T2": "BC", "T3": "CB", "T4": "CD", "T5": "EFFE"}
    assignments = [
        (txn_id, rep_id)
        for txn_id, reps in owner_history.items()
        for rep_id in reps[1:]
    ]
    changes = [
        make_change(n, "update", txn_id, rep_id=rep_id)
        for n, (txn_id, rep_id) in enumerate(assignments)
    ]
    sales = [sale(txn_id, reps[0]) for txn_id, reps in owner_history.items()]
    folder = write_tables(tmp_path, sales_transactions=sales, txn_changes=changes * 2)
    assert rows_of(deal_handover_networks(spark, folder)) == [
        ("A", "A", 4, 1, 1, 1, 1),
        ("B", "A", 4, 2, 2, 2, 2),
        ("C", "A", 4, 2, 1, 2, 1),
        ("D", "A", 4, 1, 0, 0, 1),
        ("E", "E", 2, 1, 1, 1, 1),
        ("F", "E", 2, 1, 1, 1, 1),
    ]


def test_duplicate_bookings_produce_only_consecutive_pairs(spark_at_scale, tmp_path):
    sales = [sale(f"T{index:04d}") for index in range(1000)] + [
        sale("other", amount=100.01)
    ]
    duplicates_df = double_booked_sales(
        spark_at_scale, write_tables(tmp_path, sales_transactions=sales * 2)
    )
    txn_ids = [row[0] for row in sales[:-1]]
    assert rows_of(duplicates_df, "previous_txn_id", "txn_id") == list(
        zip(txn_ids, txn_ids[1:])
    )
