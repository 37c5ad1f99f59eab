"""Stage the product catalog as a typed table and profile its margins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.lake.layout import Lake
from earnmark.operators.frames import records_to_df
from earnmark.schemas import PRODUCTS, enforce_schema
from earnmark.sources.datasets import Source, get_input_source, read_sources

STAGED_PRODUCTS = "staging/products"
PROFILE_ROWS = ("category_profile/rows", "json")
PROFILE_LINEAGE = ("category_profile/origin", "json")

CATEGORY_QUERY = """
SELECT category, COUNT(*) AS products,
       CAST(ROUND(TRY_DIVIDE(SUM(CAST(margin_pct AS DECIMAL(6, 3))), COUNT(margin_pct)), 4)
            AS DOUBLE) AS avg_margin
FROM {products}
GROUP BY category
ORDER BY products DESC, category NULLS LAST
"""

_LINEAGE_SCHEMA = (
    "source string, staged_rows bigint, query string, rows_at string, success boolean"
)


def stage_products(source: Source, lake: Lake, limit: int | None = None) -> int:
    """Overwrite the staging table with the catalog, or its first `limit` rows, and return the row count.

    Rows are sorted by all columns before applying `limit`, so the subset does not depend on file order.
    """
    products = enforce_schema(*read_sources(source), PRODUCTS, source.location)
    if limit is not None:
        products = products.orderBy(*map(F.asc_nulls_last, products.columns)).limit(
            limit
        )
    return lake.table(STAGED_PRODUCTS).replace(
        products.withColumnRenamed("name", "product_name")
    )


def profile_categories(products: DataFrame) -> DataFrame:
    """Return product count and average margin (rounded HALF_UP) per category, by descending count."""
    return products.sparkSession.sql(CATEGORY_QUERY, products=products)


def run_catalog_profile(source: Source, lake: Lake, limit: int | None = None) -> dict:
    """Stage the catalog, export its profile and lineage, and return the lineage record."""
    staged_rows = stage_products(source, lake, limit)
    export = lake.export(*PROFILE_ROWS)
    export.replace(profile_categories(lake.table(STAGED_PRODUCTS).read()))
    lineage = {
        "source": source.location,
        "staged_rows": staged_rows,
        "query": " ".join(CATEGORY_QUERY.format(products="products").split()),
        "rows_at": export.location,
        "success": True,
    }
    lake.export(*PROFILE_LINEAGE).replace(
        records_to_df(lake.spark, [lineage], _LINEAGE_SCHEMA)
    )
    return lineage


def category_margin_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage the full catalog, then export and return product count and average margin per category."""
    lake = Lake(spark, lake_dir)
    run_catalog_profile(get_input_source(spark, data_dir, "products"), lake)
    return lake.export(*PROFILE_ROWS).read()


def product_subset_staging(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, limit: int = 50
) -> DataFrame:
    """Stage the first `limit` products of the catalog as a typed table and return that table."""
    lake = Lake(spark, lake_dir)
    stage_products(get_input_source(spark, data_dir, "products"), lake, limit)
    return lake.table(STAGED_PRODUCTS).read()
