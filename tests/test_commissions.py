"""Tests for the commission rules, using hand-computed examples and property-based invariants."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from earnmark.functions.money import as_doubles
from earnmark.functions.rates import RatePlan
from earnmark.operators.enrich import enrich_sales
from earnmark.operators.totals import (
    compute_gold_totals,
    select_gold_business_columns,
    aggregate_silver,
    with_gold_ratios,
)
from earnmark.plans.catalog import profile_categories
from earnmark.plans.federation import top_reps
from earnmark.plans.report import filter_reps, format_commissions, summarize_regions
from earnmark.schemas import PRODUCTS, REPS
from tests.support import (
    create_df,
    get_physical_plan,
    product,
    rep,
    rows_of,
    sale,
    create_sales_dfs,
)


def build_gold_report(*tables):
    return select_gold_business_columns(with_gold_ratios(compute_gold_totals(*tables)))


def test_commission_requires_exact_closed_status(spark):
    statuses = ["closed", "Closed", " closed", "pending", None]
    tables = create_sales_dfs(
        spark, [sale(str(status), status=status) for status in statuses]
    )
    assert rows_of(enrich_sales(*tables), "txn_id") == [("closed",)]


def test_rate_uses_exact_tier_match_and_falls_back_to_base_rate(spark):
    tiers = {"A": "Senior", "B": "Mid", "C": "Junior", "D": "senior", "E": None}
    tables = create_sales_dfs(
        spark,
        [sale(rep_id=rep_id) for rep_id in [*tiers, "unknown", None]],
        [rep(rep_id, tier=tier) for rep_id, tier in tiers.items()],
    )
    commission_by_rep = dict(
        rows_of(as_doubles(enrich_sales(*tables)), "rep_id", "commission_amt")
    )
    assert commission_by_rep == {
        "A": 1.6,
        "B": 1.2,
        "C": 0.8,
        "D": 0.8,
        "E": 0.8,
        "unknown": 0.8,
        None: 0.8,
    }


def test_applies_custom_rate_plan(spark):
    plan = RatePlan({"Senior": Decimal("0.1234")}, base_rate=Decimal("0.01"))
    silver = enrich_sales(*create_sales_dfs(spark, [sale(), sale(rep_id=None)]), plan)
    assert rows_of(silver, "commission_amt") == [(Decimal("0.2"),), (Decimal("2.468"),)]


def test_unknown_product_counts_toward_sales_but_earns_no_commission(spark):
    sales = [sale(), sale("T2", product_id="gone", amount=50.0), sale(None, "R2", None)]
    gold = build_gold_report(
        *create_sales_dfs(spark, sales, [rep(), rep("R2", quota=0)])
    )
    assert rows_of(gold.drop("name", "region", "tier", "quota")) == [
        ("R1", 150.0, 1.6, 2, 0.2, 0.15),
        ("R2", 100.0, None, 0, None, None),
    ]


def test_duplicate_dimension_keys_cause_join_fan_out(spark):
    tables = create_sales_dfs(spark, [sale()], [rep()] * 2, [product()] * 3)
    assert enrich_sales(*tables).count() == 6
    assert rows_of(build_gold_report(*tables), "total_sales", "num_transactions") == [
        (600.0, 6)
    ]


def test_same_name_reps_are_separate_in_gold_but_merged_in_federated_ranking(spark):
    sales = [sale(rep_id=rep_id) for rep_id in ("R1", "R2", "unknown")]
    tables = create_sales_dfs(spark, sales, [rep("R1"), rep("R2")])
    assert build_gold_report(*tables).count() == 3
    ranked = top_reps(enrich_sales(*tables), tables[1])
    assert rows_of(ranked) == [("Ana", "SUR", "Senior", 1000, 200.0, 2, 20.0)]


def test_top_reps_breaks_ties_at_limit_by_name(spark):
    names = ["é", "b", None, "B"]
    tables = create_sales_dfs(
        spark,
        [sale(rep_id=str(name)) for name in names],
        [rep(str(name), name) for name in names],
    )
    ranked = top_reps(enrich_sales(*tables), tables[1], limit=2)
    assert [row.rep_name for row in ranked.collect()] == ["B", "b"]
    assert "TakeOrderedAndProject" in get_physical_plan(ranked)


def test_report_rounds_half_to_even_and_sql_rounds_half_away_from_zero(spark):
    tables = create_sales_dfs(
        spark, [sale(amount=6.25)], [rep(quota=2500)], [product(margin_pct=0.25)]
    )
    report = as_doubles(format_commissions(compute_gold_totals(*tables)))
    assert rows_of(report, "total_commission", "quota_attainment") == [(0.12, 0.2)]
    assert rows_of(
        top_reps(enrich_sales(*tables), tables[1]), "quota_attainment_pct"
    ) == [(0.3,)]
    catalog = [product(margin_pct=margin) for margin in (-0.001, 0.0, 0.0, 0.0, None)]
    assert rows_of(profile_categories(create_df(spark, catalog, PRODUCTS))) == [
        ("Software", 5, -0.0003)
    ]


def test_value_just_above_midpoint_rounds_up(spark):
    tables = create_sales_dfs(
        spark, [sale(amount=2_500_000_000.01)], [rep(quota=10**12)]
    )
    report = format_commissions(compute_gold_totals(*tables))
    assert rows_of(report, "quota_attainment") == [(Decimal("0.3"),)]


def test_region_summary_aggregates_rounded_rep_rows_and_excludes_null_regions(spark):
    sales = [sale(rep_id=rep_id, amount=0.25) for rep_id in ("R1", "R2", "unknown")]
    sales.append(sale(rep_id="R3", product_id=None))
    reps = [rep("R1"), rep("R2"), rep("R3", region="NORTE", quota=None)]
    regions = summarize_regions(
        format_commissions(compute_gold_totals(*create_sales_dfs(spark, sales, reps)))
    )
    assert rows_of(as_doubles(regions)) == [
        ("NORTE", 1, 100.0, 0.0, 1, None, None),
        ("SUR", 2, 0.5, 0.0, 2, 0.0, 0.2),
    ]


# Reference report values: rep, region, quota, total sales, transaction count and attainment percentage.
EXPECTED_REPORT = [
    ("REP003", "NORTE", 137313, 4332014.48, 536, 3154.8),
    ("REP008", "NORTE", 170174, 4249956.06, 545, 2497.4),
    ("REP010", "SUR", 98555, 3973342.51, 504, 4031.6),
    ("REP007", "NORTE", 174243, 3814486.00, 483, 2189.2),
    ("REP016", "NORTE", 69457, 3799694.43, 499, 5470.6),
]


def test_reproduces_reference_report_from_matching_sales(spark):
    sales, reps = [], []
    for rep_id, region, quota, total, count, _ in EXPECTED_REPORT:
        cents_per_sale, remainder = divmod(round(total * 100), count)
        sales += [
            sale(rep_id=rep_id, amount=(cents_per_sale + (n < remainder)) / 100)
            for n in range(count)
        ]
        reps.append(rep(rep_id, rep_id, region, quota=quota))
    tables = create_sales_dfs(spark, sales, reps)
    shared_columns = ("region", "quota", "total_sales", "num_transactions")

    report = format_commissions(compute_gold_totals(*tables))
    assert rows_of(
        as_doubles(report), "rep_id", *shared_columns, "quota_attainment"
    ) == sorted(EXPECTED_REPORT)
    ranked = top_reps(enrich_sales(*tables), tables[1])
    assert (
        ranked.select("rep_name", *shared_columns, "quota_attainment_pct").collect()
        == EXPECTED_REPORT
    )
    regions = as_doubles(summarize_regions(report))
    assert rows_of(regions, "region", "total_sales", "avg_quota_attainment") == [
        ("NORTE", 16196150.97, 3328.0),
        ("SUR", 3973342.51, 4031.6),
    ]


def test_filters_combine_and_omitted_filter_matches_all_rows(spark):
    reps = create_df(
        spark, [rep("A"), rep("B", region=None), rep("C", tier="Mid")], REPS
    )
    assert filter_reps(reps).count() == 3
    assert filter_reps(reps, rep_ids=[]).count() == 0
    assert filter_reps(reps, regions="SUR").count() == 2
    assert rows_of(filter_reps(reps, regions=["SUR"], tiers=["Senior"]), "rep_id") == [
        ("A",)
    ]


ids = st.sampled_from(["a", "b", "c"])
amounts = st.none() | st.integers(1 - 10**12, 10**12 - 1).map(lambda cents: cents / 100)
margins = st.none() | st.integers(1 - 10**6, 10**6 - 1).map(
    lambda thousandths: thousandths / 1000
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    sales=st.lists(
        st.builds(sale, st.none() | ids, st.none() | ids, ids, amounts), min_size=8
    ),
    reps=st.lists(
        st.builds(rep, ids, tier=st.sampled_from(["Senior", "Mid", None])), max_size=5
    ),
    products=st.lists(st.builds(product, ids, margin_pct=margins), max_size=5),
)
def test_direct_gold_equals_aggregated_silver_regardless_of_row_order(
    spark, sales, reps, products
):
    gold_from_silver = aggregate_silver(
        enrich_sales(*create_sales_dfs(spark, sales, reps, products))
    )
    direct_gold = compute_gold_totals(
        *create_sales_dfs(spark, sales[::-1], reps[::-1], products[::-1])
    )
    assert rows_of(direct_gold) == rows_of(gold_from_silver)
