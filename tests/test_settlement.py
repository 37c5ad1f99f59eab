"""Tests that repeated settlements rerun the merge, checks and payment but reuse up-to-date results."""

import pytest

from earnmark.errors import QualityCheckError
from earnmark.functions.money import as_doubles
from earnmark.plans.quality import VERDICT_LOG
from earnmark.plans.settlement import (
    PAYMENT_LEDGER,
    get_layer_versions,
    payroll_settlement_run,
    settle,
)
from earnmark.schemas import CHANGES, PAYOUTS, PRODUCTS
from earnmark.sources.datasets import read_input
from tests.support import (
    DAY,
    make_change,
    create_df,
    product,
    rep,
    rows_of,
    sale,
    write_tables,
)


def make_payout(payout_id, rep_id, paid_amount):
    fields = {
        "payout_id": payout_id,
        "rep_id": rep_id,
        "month": DAY,
        "paid_amount": paid_amount,
    }
    return tuple(fields.get(name) for name in PAYOUTS.names)


@pytest.fixture
def data(tmp_path) -> str:
    # Synthetic deals and payouts with nulls and duplicates.
    return write_tables(
        tmp_path / "data",
        sales_transactions=[
            sale(),
            sale(),
            sale("T2", "R2"),
            sale(None, None),
            sale("T3"),
            sale("T4", amount=None),
        ],
        txn_changes=[make_change(1, "delete", "T3")] * 2,
        sales_reps=[rep(), rep("R2"), rep("R2"), rep("R3"), rep("R4")],
        products=[product()],
        payouts=[make_payout(1, "R1", 1.0)] * 2
        + [
            make_payout(2, "R1", 1.0),
            make_payout(3, None, 0.5),
            make_payout(4, "R3", None),
        ],
    )


def test_two_settlements_build_layers_and_aggregate_payouts_once(
    spark, lake, data, stored_steps
):
    accounts = payroll_settlement_run(spark, data, lake.root)
    assert (lake.silver.version(), lake.gold.version()) == (1, 1)
    assert rows_of(lake.table(VERDICT_LOG).read(), "evaluated") == [(10,), (10,)]
    input_files_per_step = [
        *(step.files_read for step in stored_steps),
        accounts.inputFiles(),
    ]
    assert (
        sum(
            any("payouts.parquet" in path for path in paths)
            for paths in input_files_per_step
        )
        == 1
    )


def test_accounts_keep_null_ids_and_deduplicate_payouts(spark, data):
    assert rows_of(payroll_settlement_run(spark, data)) == [
        ("R1", 3.2, 2.0, "pay", 1.2, 0.0),
        ("R2", 3.2, 0.0, "hold", 0.0, 3.2),
        ("R3", 0.0, 0.0, "none", 0.0, 0.0),
        (None, 0.8, 0.5, "hold", 0.0, 0.3),
    ]


def test_later_settlement_enforces_checks_and_picks_up_table_changes(spark, lake, data):
    payroll_settlement_run(spark, data, lake.root, runs=1)
    payouts = read_input(spark, data, "payouts")
    versions = get_layer_versions(lake)
    with pytest.raises(QualityCheckError):
        settle(lake, payouts, settled_versions=versions)

    settle(
        lake,
        payouts,
        create_df(spark, [make_change(2, "insert", "N1")], CHANGES),
        False,
        settled_versions=versions,
    )
    versions = get_layer_versions(lake)
    lake.bronze.products.replace(create_df(spark, [product(margin_pct=0.4)], PRODUCTS))
    settle(lake, payouts, stop_on_failed_checks=False, settled_versions=versions)
    assert rows_of(as_doubles(lake.table(PAYMENT_LEDGER).read()), "payment") == [
        (1.2,),
        (1.6,),
        (4.8,),
    ]

    versions = get_layer_versions(lake)
    expected_gold_rows = rows_of(lake.gold.read())
    lake.gold.replace(lake.gold.read().limit(0))
    assert (
        settle(lake, payouts, stop_on_failed_checks=False, settled_versions=versions)[
            "reps_paid"
        ]
        == 0
    )
    assert rows_of(lake.gold.read()) == expected_gold_rows
