"""Silver layer: closed sales enriched with rep, product, rate and commission data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import COMMISSION, MARGIN, exact_amount
from earnmark.functions.rates import STANDARD_PLAN, RatePlan
from earnmark.operators.joins import join_master_tables
from earnmark.operators.sizing import repartition_for_parallelism

CLOSED = "closed"
PENDING = "pending"

SILVER_COLUMNS = (
    "product_id",
    "rep_id",
    "txn_id",
    "amount",
    "date",
    "status",
    "name",
    "region",
    "tier",
    "quota",
    "product_name",
    "category",
    "margin_pct",
    "commission_rate",
    "commission_amt",
)


def with_decimal_amount(transactions: DataFrame) -> DataFrame:
    """Convert `amount` to the exact decimal it represents."""
    return transactions.withColumn("amount", exact_amount("amount"))


def filter_closed_sales(transactions: DataFrame) -> DataFrame:
    """Return the transactions that earn commission (status exactly 'closed'), with decimal amounts."""
    return with_decimal_amount(transactions.filter(F.col("status") == CLOSED))


def filter_pending_deals(transactions: DataFrame) -> DataFrame:
    """Return the transactions whose status is exactly 'pending', with decimal amounts."""
    return with_decimal_amount(transactions.filter(F.col("status") == PENDING))


def enrich_sales(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    plan: RatePlan = STANDARD_PLAN,
) -> DataFrame:
    """Build Silver rows by left-joining closed sales to reps and products and computing commission.

    Bad master data never drops a sale. An unknown rep gets the base rate, an unknown product
    gives a null commission, and a duplicate master key duplicates the sale; the data-quality
    checks are meant to catch these cases. Commission is amount * margin * rate, unrounded.
    """
    sales = filter_closed_sales(transactions)
    product_dim = products.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        F.col("margin_pct").cast(MARGIN),
    )
    joined = join_master_tables(sales, rep_id=reps, product_id=product_dim)
    commission = F.col("amount") * F.col("margin_pct") * F.col("commission_rate")
    return (
        joined.withColumn("commission_rate", plan.rate_of(F.col("tier")))
        .withColumn("commission_amt", commission.cast(COMMISSION))
        .select(*SILVER_COLUMNS)
    )


def with_ingestion_time(silver: DataFrame) -> DataFrame:
    """Add `ingested_at`, the start time of the write, which is the same for every row."""
    return silver.withColumn("ingested_at", F.current_timestamp())


def prepare_silver_for_write(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    plan: RatePlan = STANDARD_PLAN,
) -> DataFrame:
    """Build the Silver rows with enough partitions for the write to use all cores."""
    return with_ingestion_time(
        enrich_sales(repartition_for_parallelism(transactions), reps, products, plan)
    )
