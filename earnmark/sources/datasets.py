"""File and catalog input tables, validated against their declared schemas on read."""

from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earnmark import files
from earnmark.errors import MissingInputError
from earnmark.schemas import INPUT_TABLES, enforce_schema
from earnmark.session import run_concurrently


class Source(Protocol):
    """A readable job input. Lake tables also implement this protocol."""

    @property
    def spark(self) -> SparkSession:
        """The session used to read the source."""

    @property
    def location(self) -> str:
        """The source's location, for messages and logs."""

    def exists(self) -> bool:
        """Return whether the source is accessible."""

    def read(self) -> DataFrame:
        """Read all rows of the source."""


def require_sources(*sources: Source) -> None:
    """Fail fast with a `MissingInputError` listing all missing sources, if there are any."""
    missing = [source.location for source in sources if not source.exists()]
    if missing:
        raise MissingInputError(f"missing input: {', '.join(missing)}")


def with_strict_schema(source: Source) -> Source:
    """Return the source configured to reject undeclared columns instead of ignoring them."""
    return (
        replace(source, allow_extra=False) if hasattr(source, "allow_extra") else source
    )


def read_sources(*sources: Source) -> list[DataFrame]:
    """Check that all sources exist, then read them concurrently."""
    require_sources(*sources)
    return (
        run_concurrently(sources[0].spark, *(source.read for source in sources))
        if sources
        else []
    )


@dataclass(frozen=True)
class FileSource:
    """A file or folder in a self-describing format that the session can load."""

    spark: SparkSession
    location: str
    schema: StructType
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return files.exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the rows, failing on missing columns, extra columns or type mismatches."""
        df = self.spark.read.format(self.file_format).load(self.location)
        return enforce_schema(df, self.schema, self.location)


@dataclass(frozen=True)
class CatalogSource:
    """A table or view registered in one of the session's catalogs, such as `hr.people.sales_reps`."""

    spark: SparkSession
    location: str
    schema: StructType
    allow_extra: bool = True

    def exists(self) -> bool:
        """Return whether the catalog is configured and contains the table."""
        try:
            return self.spark.catalog.tableExists(self.location)
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        """Read the declared columns. Extra columns are an error unless `allow_extra` is set."""
        return enforce_schema(
            self.spark.table(self.location),
            self.schema,
            self.location,
            self.allow_extra,
        )


class SalesSources(NamedTuple):
    """The sources of the three tables needed to calculate commissions."""

    transactions: Source
    reps: Source
    products: Source


def get_input_source(spark: SparkSession, data_dir: str, name: str) -> FileSource:
    """Return the source for `<data_dir>/<name>.parquet`."""
    return FileSource(
        spark, files.join(data_dir, f"{name}.parquet"), INPUT_TABLES[name]
    )


def get_sales_sources(
    spark: SparkSession, data_dir: str, transactions_table: str = "sales_transactions"
) -> SalesSources:
    """Return the transaction, rep and product sources in `data_dir`."""
    names = (transactions_table, "sales_reps", "products")
    return SalesSources(*(get_input_source(spark, data_dir, name) for name in names))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`."""
    return read_sources(*(get_input_source(spark, data_dir, name) for name in names))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from `data_dir`."""
    return read_inputs(spark, data_dir, name)[0]


def read_sales_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the transactions, reps and products tables from `data_dir`, in that order."""
    return read_sources(*get_sales_sources(spark, data_dir))
