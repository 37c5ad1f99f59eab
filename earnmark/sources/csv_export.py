"""Strict, line-by-line reader for the order system's CSV export.

An export is read either from its files or from an archive table of `file_name`, `line_no` and
`line`. In both cases each line is parsed into a typed record or rejected with a reason, and a
malformed line never affects the next one.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark import files
from earnmark.functions.text import (
    parse_csv_fields,
    empty_to_null,
    parse_iso_date,
    full_match,
)
from earnmark.operators.joins import lookup
from earnmark.schemas import REJECTED_EXPORT_LINES, TRANSACTIONS
from earnmark.scratch import materialize, materialize_with_metrics

COLUMNS = tuple(TRANSACTIONS.names)
HEADER = ",".join(COLUMNS)
AMOUNT_PATTERN = r"-?[0-9]{1,10}([.][0-9]{1,2})?"
ACCEPTED = "ok"

_NUM_FILE_BUCKETS = 1 << 16
# Lines matching the fast path are always valid. Others, such as a 29 February, need the full parse.
_SIMPLE_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'
_COMMON_DATE_PATTERN = r"[12][0-9]{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_FAST_PATH_LINE_PATTERN = ",".join(
    [
        *[_SIMPLE_FIELD_PATTERN] * 3,
        *(
            f'(?:{pattern}|"{pattern}")?'
            for pattern in (AMOUNT_PATTERN, _COMMON_DATE_PATTERN)
        ),
        _SIMPLE_FIELD_PATTERN,
    ]
)


class ParsedExport(NamedTuple):
    """An export's valid records and rejected lines, excluding empty lines and valid headers.

    `records` has `file_name` and the six typed columns; empty fields are null, and nothing is
    trimmed or repaired. `refused` has the file name, line number, raw text and a `verdict` naming
    the first failed check: 'bad_header', 'bad_shape', 'bad_amount' or 'bad_date'.
    """

    records: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class CsvExport:
    """A CSV file with a header, or a folder of them. Large files are read in parallel blocks."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        """Return whether the path exists."""
        return files.exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the raw text of all files, as input for `parse` or `archive`."""
        return _with_file_metadata(
            self.spark.read.text(self.location, recursiveFileLookup=True)
        )

    def watch(self, max_bytes_per_batch: int) -> DataFrame:
        """Stream the raw text of the files. A file is never split across micro-batches."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=max_bytes_per_batch, **files.ANY_FILE_AGE
        )
        return _with_file_metadata(reader.text(self.location, recursiveFileLookup=True))

    def parse(self, text: DataFrame) -> ParsedExport:
        """Parse and validate the raw text, materializing only the lines that may be invalid.

        A first pass records each block's size and header, and collects the lines that miss the fast
        path along with their line numbers. The records are then parsed once as they are written,
        without a shuffle, regardless of the number of files.
        """
        suspect_lines, blocks = _number_lines(
            text, ~full_match(F.col("line"), _FAST_PATH_LINE_PATTERN)
        )
        headerless_files, metrics = materialize_with_metrics(
            blocks.filter((F.col("block") == 0) & ~F.col("starts_with_header")).select(
                "path"
            ),
            lots=F.collect_set(_file_bucket()),
        )
        if metrics["lots"]:
            # Every line of these files is rejected. The bucket filter avoids rereading most other files.
            bucket_lines = text.filter(_file_bucket().isin(metrics["lots"]))
            headerless_lines = lookup(
                _number_lines(bucket_lines, F.lit(True))[0],
                headerless_files,
                ["path"],
                "left_semi",
            )
            suspect_lines = lookup(
                suspect_lines, headerless_files, ["path"], "left_anti"
            ).unionByName(headerless_lines)
        validated, validated_suspect_lines = (
            _validate_lines(_parse_fields(lines, headerless_files)).withColumn(
                "file_name", self._file_name()
            )
            for lines in (text, suspect_lines)
        )
        records = validated.filter(F.col("verdict") == ACCEPTED).select(
            "file_name", *COLUMNS
        )
        return ParsedExport(records, _select_rejected_lines(validated_suspect_lines))

    def archive(self, text: DataFrame) -> DataFrame:
        """Convert the raw text to the table of numbered lines used by the file audits."""
        lines, _ = _number_lines(text, F.lit(True))
        return lines.select(self._file_name().alias("file_name"), "line_no", "line")

    def _file_name(self) -> Column:
        """Decode a file's `path` URI into a path relative to the export folder."""
        depth = files.depth(self.spark, self.location)
        encoded_path = F.regexp_replace(
            "path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{0,{depth}}}/", ""
        )
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def is_header() -> Column:
    """Return whether a line is the first of its file and matches the expected header."""
    return (F.col("line_no") == 1) & (F.col("line") == HEADER)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add a per-file `has_header` flag and `fields`, which is null unless there are exactly six."""
    export_files = lines.groupBy("file_name").agg(
        F.bool_or(is_header()).alias("has_header")
    )
    return _parse_fields(
        lines,
        materialize(export_files.filter(~F.col("has_header")).select("file_name")),
    )


def parse_lines(lines: DataFrame) -> ParsedExport:
    """Parse and validate an archive table of lines. The records also keep their `line_no`."""
    validated = _validate_lines(split_lines(lines))
    records = validated.filter(F.col("verdict") == ACCEPTED).select(
        "file_name", "line_no", *COLUMNS
    )
    return ParsedExport(records, _select_rejected_lines(validated))


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def _file_bucket() -> Column:
    """Hash `path` into a bucket, so that a filter on any set of files has a bounded size."""
    return F.pmod(F.xxhash64("path"), F.lit(_NUM_FILE_BUCKETS))


def _number_lines(text: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Return the lines matching `condition` with their `line_no`, and per-block stats, in one pass.

    Row ids are consecutive within a block, so a line number is the row id plus a `shift` derived
    from the sizes of the preceding blocks. This avoids moving a whole file into one task.
    """
    row_ranges = materialize(
        text.withColumn("row", F.monotonically_increasing_id())
        .groupBy(
            "path",
            "block",
            *(
                F.when(condition, F.col(name)).alias(f"kept_{name}")
                for name in ("row", "line")
            ),
        )
        .agg(
            F.min("row").alias("first_row"),
            F.max("row").alias("last_row"),
            F.min(F.when(F.col("line") == HEADER, F.col("row"))).alias("header_row"),
        )
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    blocks = (
        row_ranges.groupBy("path", "block")
        .agg(
            (F.max("last_row") - F.min("first_row") + 1).alias("lines"),
            F.max("last_row").alias("last_row"),
            F.min("header_row")
            .eqNullSafe(F.min("first_row"))
            .alias("starts_with_header"),
        )
        .withColumn("shift", last_line_no - F.col("last_row"))
    )
    # A block is at most one input partition, so this join has no hot key.
    matched_lines = row_ranges.filter(F.col("kept_row").isNotNull()).join(
        blocks, ["path", "block"]
    )
    line_no = (F.col("kept_row") + F.col("shift")).alias("line_no")
    return (
        matched_lines.select("path", line_no, F.col("kept_line").alias("line")),
        blocks,
    )


def _parse_fields(lines: DataFrame, headerless_files: DataFrame) -> DataFrame:
    flagged_files = headerless_files.withColumn("headless", F.lit(True))
    # Exploding a one-element array stops downstream filters from inlining and re-evaluating the split.
    fields = F.explode(F.array(parse_csv_fields(F.col("line"), len(COLUMNS))))
    return lookup(lines, flagged_files, headerless_files.columns).select(
        *lines.columns, F.isnull("headless").alias("has_header"), fields.alias("fields")
    )


def _validate_lines(parsed_lines: DataFrame) -> DataFrame:
    """Add the `verdict` and the typed columns, which are only meaningful for accepted lines."""
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(COLUMNS)}
    verdict = (
        F.when(~F.col("has_header"), "bad_header")
        .when(F.col("fields").isNull(), "bad_shape")
        .when(~full_match(raw_fields["amount"], f"({AMOUNT_PATTERN})?"), "bad_amount")
        .when(
            (raw_fields["date"] != "") & parse_iso_date(raw_fields["date"]).isNull(),
            "bad_date",
        )
        .otherwise(ACCEPTED)
    )
    typed_columns = {name: empty_to_null(field) for name, field in raw_fields.items()}
    # Adding zero normalizes '-0.00' to positive zero.
    typed_columns["amount"] = typed_columns["amount"].try_cast("double") + 0.0
    typed_columns["date"] = typed_columns["date"].try_cast("date")
    return parsed_lines.withColumns({**typed_columns, "verdict": verdict})


def _select_rejected_lines(validated: DataFrame) -> DataFrame:
    is_rejected = (F.col("verdict") != ACCEPTED) & (F.col("line") != "") & ~is_header()
    return validated.filter(is_rejected).select(*REJECTED_EXPORT_LINES.names)
