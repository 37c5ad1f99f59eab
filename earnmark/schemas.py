"""Input table schemas and schema enforcement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from earnmark.errors import SchemaMismatchError

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Expected categories in the product catalog.
CATEGORIES = ("Software", "Hardware", "Services")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DEAL_COLUMN_TYPES = dict(
    txn_id=TEXT, rep_id=TEXT, product_id=TEXT, amount=NUMBER, date=DATE, status=TEXT
)
_REP_COLUMN_TYPES = dict(rep_id=TEXT, name=TEXT, region=TEXT, tier=TEXT, quota=INTEGER)

TRANSACTIONS = build_schema(**_DEAL_COLUMN_TYPES)
REPS = build_schema(**_REP_COLUMN_TYPES)
PRODUCTS = build_schema(product_id=TEXT, name=TEXT, category=TEXT, margin_pct=NUMBER)
EXPORT_LINES = build_schema(file_name=TEXT, line_no=INTEGER, line=TEXT)
REJECTED_EXPORT_LINES = build_schema(
    file_name=TEXT, line_no=INTEGER, line=TEXT, verdict=TEXT
)
EXPORT_RECORDS = build_schema(file_name=TEXT, **_DEAL_COLUMN_TYPES)
CHANGES = build_schema(
    change_id=INTEGER,
    op=TEXT,
    **_DEAL_COLUMN_TYPES,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)
REP_REVISIONS = build_schema(
    revision_id=INTEGER, **_REP_COLUMN_TYPES, effective_date=DATE
)
REPORTING_LINES = build_schema(rep_id=TEXT, manager_id=TEXT)
RATE_PLANS = build_schema(plan_name=TEXT, tier=TEXT, rate=NUMBER)
PAYOUTS = build_schema(
    payout_id=INTEGER, rep_id=TEXT, month=DATE, paid_amount=NUMBER, paid_on=DATE
)
QUALITY_RULES = build_schema(
    rule_id=INTEGER,
    kind=TEXT,
    column_name=TEXT,
    other_column=TEXT,
    min_value=NUMBER,
    max_value=NUMBER,
    allowed_values=ArrayType(TEXT),
)

INPUT_TABLES = {
    "sales_transactions": TRANSACTIONS,
    "sales_reps": REPS,
    "products": PRODUCTS,
    "txn_csv_lines": EXPORT_LINES,
    "txn_changes": CHANGES,
    "rep_revisions": REP_REVISIONS,
    "reporting_lines": REPORTING_LINES,
    "rate_plans": RATE_PLANS,
    "quality_rules": QUALITY_RULES,
    "payouts": PAYOUTS,
}


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether a source column's type is compatible with the expected type."""
    if expected == NUMBER:
        return isinstance(actual, NumericType)
    if expected == INTEGER:
        is_integral_decimal = isinstance(actual, DecimalType) and actual.scale == 0
        return isinstance(actual, IntegralType) or is_integral_decimal
    if expected == TIMESTAMP_NTZ:
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual.simpleString() == expected.simpleString()


def enforce_schema(
    df: DataFrame, schema: StructType, source_name: str, allow_extra: bool = False
) -> DataFrame:
    """Validate a DataFrame against `schema`, then select and cast its columns in schema order.

    Raises a single `SchemaMismatchError` listing every missing column, extra column and type mismatch.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"missing column {field.name}"
        for field in schema
        if field.name not in actual_types
    ]
    if not allow_extra:
        errors += [
            f"extra column {column}"
            for column in actual_types
            if column not in schema.names
        ]
    errors += [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if field.name in actual_types
        and not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaMismatchError(f"{source_name}: {'; '.join(errors)}")
    if df.schema == schema:
        return df
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
