"""Versioned tables stored as plain directories of files, with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a failed job would leave
no commission data. Here every write is staged, committed with a small numbered manifest file, and
then renamed into the table directory, where any program can read it:

    <lake>/<table>/part-...                 the current data only
    <lake>/_versions/<table>/000002.json    manifest; the highest number is the current version
    <lake>/_versions/<table>/000001/        archived files that version 2 replaced

If a job fails during the renames, the next access completes them. Nothing is deleted. A table
supports one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnmark import files
from earnmark.errors import ConcurrentWriteError, MissingInputError
from earnmark.schemas import enforce_schema
from earnmark.session import parquet_options


class Batch(NamedTuple):
    """A writer id and monotonically increasing batch number, used to detect replayed writes."""

    writer: str
    number: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version, including the renames needed to publish it.

    `partitioning` maps each partition column name to the SQL expression for its values.
    `retires` lists the partitions that the `staged` files replace; "." means the whole table.
    """

    file_format: str
    schema: dict
    partitioning: Mapping[str, str]
    progress: Mapping[str, int]
    staged: str = ""
    retires: Collection[str] = ()
    is_whole: bool = True


@dataclass(frozen=True)
class Table:
    """A table that supports full overwrite, partition overwrite and append. Writes return a row count.

    If `file_format` is not set, an existing table keeps its format and a new one uses Parquet.
    `compact` enables stronger Parquet compression, which helps when rows repeat long master data values.
    """

    spark: SparkSession
    root: str
    name: str
    file_format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    compact: bool = False

    @property
    def location(self) -> str:
        """The directory that contains the current data files."""
        return files.join(self.root, self.name)

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 if nothing has been committed."""
        return files.find_last_file_number(
            self.spark, lambda number: f"{self._archive(number)}.json"
        )

    def exists(self) -> bool:
        """Return whether any version has been committed. Uncommitted writes do not count."""
        return files.exists(self.spark, f"{self._archive(1)}.json")

    def manifest(self) -> Manifest:
        """Return the manifest of the current version."""
        return self._put_in_place(self.version())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version, or an earlier `version` that was replaced by a full overwrite.

        A DataFrame of the current version is valid only until the next write.
        """
        current_version = self.version()
        manifest = self._put_in_place(current_version)
        path = self.location
        if version not in (None, current_version):
            manifest = self._manifest_of(version)
            path = self._archive(version)
            if not self._manifest_of(version + 1).is_whole:
                raise MissingInputError(
                    f"version {version} of {self.location} was changed in place"
                )
        return self._load(manifest, path).select(*_parse_schema(manifest).names)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given partitions, using partition pruning to skip all other files."""
        manifest = self.manifest()
        (partition_column,) = manifest.partitioning
        pruned_df = self._load(manifest, self.location).filter(
            F.col(partition_column).isin(list(values))
        )
        return pruned_df.select(*_parse_schema(manifest).names)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that readers need not wait for the first write."""
        if not self.exists():
            self.replace(self.spark.read.load([], "parquet", schema))

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partitioning: Mapping[str, str] | None = None,
    ) -> int:
        """Overwrite the table with `df` and reset its batch progress to `batch` only."""
        return self._write_whole(df, partitioning or {}, _advance_progress({}, batch))

    def rewrite(
        self, df: DataFrame, batch: Batch | None, partitioning: Mapping[str, str]
    ) -> int:
        """Overwrite the table with rows derived from it, so earlier batches still count as committed."""
        return self._write_whole(
            df, partitioning, _advance_progress(self.manifest().progress, batch)
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, onto: int | None = None
    ) -> int:
        """Append rows, creating the table if needed. An already committed batch is skipped.

        If `onto` is given, the write fails unless it is still the current version.
        """
        if not self.exists():
            return self.replace(df, batch)
        return 0 if self.holds(batch) else self.replace_partitions(df, (), batch, onto)

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection,
        batch: Batch | None = None,
        onto: int | None = None,
    ) -> int:
        """Overwrite the given partitions with `df` in a single commit, leaving the others unchanged."""
        onto = onto or self.version()
        base_manifest = self._put_in_place(onto)
        partition_dirs = (
            f"{column}={value}"
            for column in base_manifest.partitioning
            for value in values
        )
        replaced_dirs = [
            name
            for name in partition_dirs
            if files.exists(self.spark, files.join(self.location, name))
        ]
        new_manifest = replace(
            base_manifest,
            progress=_advance_progress(base_manifest.progress, batch),
            retires=replaced_dirs,
            is_whole=False,
        )
        return self._commit(
            enforce_schema(df, _parse_schema(base_manifest), self.location),
            new_manifest,
            onto + 1,
        )

    def holds(self, batch: Batch | None) -> bool:
        """Return whether this batch has already been committed."""
        return batch is not None and batch.number <= self.progress(batch.writer)

    def progress(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self.manifest().progress.get(writer, -1) if self.exists() else -1

    def _archive(self, version: int | None = None) -> str:
        return files.join(
            self.root,
            "_versions",
            self.name,
            *([] if version is None else [f"{version:06d}"]),
        )

    def _manifest_of(self, version: int) -> Manifest:
        path = f"{self._archive(version)}.json"
        if not files.exists(self.spark, path):
            raise MissingInputError(
                f"missing input: {f'version {version} of ' if version else ''}{self.location}"
            )
        return Manifest(**json.loads(files.read_text(self.spark, path)))

    def _load(self, manifest: Manifest, path: str) -> DataFrame:
        schema = _parse_schema(manifest)
        for derived_column in manifest.partitioning.keys() - schema.names:
            schema.add(derived_column, "long")
        return self.spark.read.load(path, manifest.file_format, schema, **self.options)

    def _write_whole(
        self,
        df: DataFrame,
        partitioning: Mapping[str, str],
        progress: Mapping[str, int],
    ) -> int:
        version = self.version()
        default_format = (
            self._put_in_place(version).file_format if version else "parquet"
        )
        new_manifest = Manifest(
            self.file_format or default_format,
            df.schema.jsonValue(),
            partitioning,
            progress,
        )
        replaced_dirs = ["."] if files.exists(self.spark, self.location) else []
        return self._commit(
            df, replace(new_manifest, retires=replaced_dirs), version + 1
        )

    def _commit(self, df: DataFrame, new_manifest: Manifest, version: int) -> int:
        manifest = replace(new_manifest, staged=f"staged-{uuid.uuid4().hex}")
        row_count = self._stage(df, manifest)
        manifest_json = json.dumps(asdict(manifest))
        if not files.write_text_atomically(
            self.spark, f"{self._archive(version)}.json", manifest_json, self._archive()
        ):
            raise ConcurrentWriteError(f"{self.location} was changed by another writer")
        self._put_in_place(version)
        return row_count

    def _stage(self, df: DataFrame, manifest: Manifest) -> int:
        """Write `df` to a staging directory hidden from readers and return the observed row count."""
        observation = Observation()
        output_df = df.withColumns(
            {
                name: F.expr(expression)
                for name, expression in manifest.partitioning.items()
            }
        )
        default_options = (
            parquet_options(self.spark)
            if self.compact and manifest.file_format == "parquet"
            else {}
        )
        output_df.observe(observation, F.count("*").alias("rows")).write.save(
            files.join(self._archive(), manifest.staged),
            manifest.file_format,
            partitionBy=list(manifest.partitioning) or None,
            **{**default_options, **self.options},
        )
        return observation.get["rows"]

    def _put_in_place(self, version: int) -> Manifest:
        """Complete any pending renames for a committed version and return its manifest."""
        spark = self.spark
        manifest = self._manifest_of(version)
        archive_dir = self._archive(version - 1)
        staging_dir = files.join(self._archive(), manifest.staged)
        if not files.exists(spark, staging_dir):
            return manifest
        for name in manifest.retires:
            files.move_once(
                spark, files.join(self.location, name), files.join(archive_dir, name)
            )
        if manifest.is_whole:
            files.move_once(spark, staging_dir, self.location)
        else:
            for name in files.list_visible_entries(spark, staging_dir):
                files.move_once(
                    spark,
                    files.join(staging_dir, name),
                    files.join(self.location, name),
                )
            files.move_once(spark, staging_dir, files.join(archive_dir, "_markers"))
        return manifest


def _parse_schema(manifest: Manifest) -> StructType:
    return StructType.fromJson(manifest.schema)


def _advance_progress(
    progress: Mapping[str, int], batch: Batch | None
) -> dict[str, int]:
    return {**progress, **dict([batch] if batch else [])}


@dataclass(frozen=True)
class MonthlyTable(Table):
    """A table partitioned by its `month` column, a nullable date."""

    def replace(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Overwrite the table with `df`."""
        return super().replace(df, batch, {"month": "month"})

    def replace_months(self, df: DataFrame, months: Collection[date]) -> int:
        """Overwrite only the given months in a single commit. Months with no rows in `df` are cleared."""
        filtered_df = df.filter(F.col("month").isin(list(months)))
        return (
            self.replace_partitions(filtered_df, months)
            if self.exists()
            else self.replace(filtered_df)
        )
