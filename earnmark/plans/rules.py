"""Table-driven quality rules: configure columns, bounds and allowed values without code changes."""

from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from earnmark.errors import EarnmarkError
from earnmark.operators import checks
from earnmark.operators.enrich import enrich_sales
from earnmark.sources.datasets import read_input, read_sales_tables

# No Silver value has more decimal places or a greater magnitude than these limits.
_BOUND_RESOLUTION = Decimal("1e-9")
_MAX_BOUND_MAGNITUDE = Decimal(10**20)


def compile_rule(rule: Row, schema: StructType) -> checks.Check | None:
    """Compile a rule into a check, or return None if its kind or columns are invalid for the schema."""
    column_types = {field.name: field.dataType for field in schema}
    column = rule.column_name
    data_type = column_types.get(rule.column_name)
    is_numeric = isinstance(data_type, NumericType)
    match rule.kind:
        case "not_null" if data_type:
            return checks.not_null(rule.rule_id, column)
        case "unique" if data_type:
            return checks.unique(rule.rule_id, column)
        case "between" if is_numeric:
            low = _normalize_bound(rule.min_value, ROUND_CEILING)
            high = _normalize_bound(rule.max_value, ROUND_FLOOR)
            return checks.between(rule.rule_id, column, low, high)
        case "in_set" if isinstance(data_type, StringType):
            allowed = [
                value for value in rule.allowed_values or [] if value is not None
            ]
            return checks.in_set(rule.rule_id, column, allowed)
        case "greater_than" if is_numeric and isinstance(
            column_types.get(rule.other_column), NumericType
        ):
            return checks.greater_than(rule.rule_id, column, rule.other_column)
    return None


def _normalize_bound(value: float | None, rounding_mode: str) -> Decimal | None:
    """Convert a bound to a decimal within Spark's precision without changing which values pass."""
    if value is None:
        return None
    bound = max(-_MAX_BOUND_MAGNITUDE, min(Decimal(repr(value)), _MAX_BOUND_MAGNITUDE))
    step = max(_BOUND_RESOLUTION, Decimal(1).scaleb(min(bound.as_tuple().exponent, 0)))
    return bound.quantize(step, rounding_mode, Context(prec=38))


def compile_suite(rules_df: DataFrame | None, schema: StructType) -> list[checks.Check]:
    """Compile the quality gate's checks from a rule table, defaulting to the ten standard checks.

    An invalid rule or an empty rule table raises an error, because skipping a rule would let
    through the data it was meant to reject.
    """
    if rules_df is None:
        return checks.build_silver_checks()
    checks_by_id = _compile_rules(rules_df, schema)
    invalid_ids = sorted(
        rule_id for rule_id, check in checks_by_id.items() if check is None
    )
    if invalid_ids:
        raise EarnmarkError(
            f"these rules do not fit Silver: {', '.join(map(str, invalid_ids))}"
        )
    if not checks_by_id:
        raise EarnmarkError("the rule table is empty")
    return list(checks_by_id.values())


def _compile_rules(
    rules_df: DataFrame, schema: StructType
) -> dict[int, checks.Check | None]:
    checks_by_id = {}
    for rule in rules_df.toLocalIterator():
        if rule.rule_id in checks_by_id:
            raise EarnmarkError("the rule table repeats a rule_id")
        checks_by_id[rule.rule_id] = compile_rule(rule, schema)
    return checks_by_id


def apply_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per rule: 'passed' or 'failed' with the failing row count, or 'invalid'.

    An invalid rule does not prevent the others from running.
    """
    valid_checks = [
        check for check in _compile_rules(rules_df, df.schema).values() if check
    ]
    outcomes_df = rules_df.select("rule_id")
    if valid_checks:
        results_df = checks.evaluate(df, valid_checks).withColumnRenamed(
            "check_id", "rule_id"
        )
        outcomes_df = outcomes_df.join(results_df, "rule_id", "left")
    else:
        outcomes_df = outcomes_df.withColumn(
            "unexpected_count", F.lit(None).cast("long")
        )
    unexpected_count = F.col("unexpected_count")
    outcome = (
        F.when(unexpected_count == 0, "passed")
        .when(unexpected_count > 0, "failed")
        .otherwise("invalid")
    )
    return outcomes_df.select("rule_id", outcome.alias("outcome"), unexpected_count)


def configured_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Silver against the suite in the `quality_rules` table."""
    silver_df = enrich_sales(*read_sales_tables(spark, data_dir))
    return apply_rules(silver_df, read_input(spark, data_dir, "quality_rules"))
