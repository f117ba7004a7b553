"""Read and parse pipe-delimited pump export files."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpcast.cluster import checkpoint
from pumpcast.functions.columns import prevent_inlining
from pumpcast.operators.joins import broadcast_by_row_count
from pumpcast.sources.files import file_stream
from pumpcast.sources.tables import StoredTable

# The standard export header, and the types and patterns used to validate non-empty fields.
EXPORT_HEADER = (
    "PtID|DeviceDtTm|CGMVal|BasalDelivPrev|MealBolus|BolusDelivPrev|PumpSerial"
)
REQUIRED_FIELDS = {
    "ptid": "bigint",
    "devicedttm": "string",
    "cgmval": "double",
    "basaldelivprev": "double",
    "mealbolus": "double",
    "bolusdelivprev": "double",
}
OPTIONAL_FIELDS = {"recid": "bigint"}
MAX_HEADERS = 100
_TYPE_PATTERNS = {"bigint": r"\A[0-9]{1,18}\z", "double": r"\A-?[0-9]+(?:\.[0-9]+)?\z"}

# Renames applied after lowercasing the header fields. Most avoid collisions with columns added during ingestion.
_COLUMN_RENAMES = {"pumpserial": "pump_serial"} | {
    name: f"{name}_field" for name in ("line_text", "reason", "status")
}


def read_device_log(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed exports with Spark's CSV reader, inferring the schema unless one is given.

    The read fails unless all files share a header and any given schema matches its column names and order.
    For mixed headers or potentially malformed lines, use ``read_export_lines`` and ``parse_exports``.
    """
    device_log = spark.read.csv(
        path,
        schema,
        sep="|",
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
    )
    return device_log.toDF(*map(_column_name, device_log.columns))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("line_text")


def stream_export_lines(
    spark: SparkSession,
    path: str,
    header: str = EXPORT_HEADER,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream lines from export files as they arrive in ``path``. A conflicting header fails the stream."""
    return _validate_headers(
        file_stream(spark, files_per_batch).text(path).toDF("line_text"), header
    )


def parse_exports(lines: DataFrame) -> DataFrame:
    """Apply ``parse_export`` to the output of ``read_export_lines``, using each file's own header.

    A file without a header uses the one shared by all other files, falling back to the standard header. Columns
    missing from a file are null. Conflicting headers within a file raise an error.
    """
    file_lines = lines.select("line_text", F.col("_metadata.file_path").alias("file"))
    lookup = checkpoint(
        file_lines.filter(_is_header())
        .groupBy("file")
        .agg(F.min("line_text").alias("header"))
    )
    headers = sorted(
        header for (header,) in lookup.select("header").distinct().take(MAX_HEADERS + 1)
    )
    if len(headers) > MAX_HEADERS:
        raise ValueError(
            f"the files have more than {MAX_HEADERS} different headers; load them in groups"
        )
    if len(headers) <= 1:
        lines_by_header = {headers[0] if headers else EXPORT_HEADER: lines}
    else:
        joined = file_lines.join(
            broadcast_by_row_count(lookup, lookup.count()), "file", "left"
        ).fillna(EXPORT_HEADER, "header")
        lines_by_header = {
            header: joined.filter(F.col("header") == header)
            for header in [*headers, EXPORT_HEADER]
        }
    parsed = (
        parse_export(_validate_headers(df, header), header)
        for header, df in lines_by_header.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parsed
    )


def is_data_line(header: str = EXPORT_HEADER) -> Column:
    """Return a predicate that excludes empty lines and headers at any position, as exports are often concatenated."""
    return ~F.col("line_text").isin("", header)


def parse_export(lines: DataFrame, header: str = EXPORT_HEADER) -> DataFrame:
    """Parse each data line into typed columns, keeping ``line_text`` and adding a rejection ``reason`` if invalid.

    Lines are split manually because the CSV reader accepts values such as "NaN" or " 1e3" as numbers and silently
    drops blank lines. Empty and missing fields become null, extra fields are ignored, and values are not trimmed.
    """
    names = [_column_name(title) for title in header.split("|")]
    if missing := REQUIRED_FIELDS.keys() - set(names):
        raise ValueError(f"the header {header!r} lacks the columns {sorted(missing)}")
    fields = _split_lines(lines.filter(is_data_line(header)), len(names)).select(
        *(
            F.nullif(F.get("fields", i), F.lit("")).alias(name)
            for i, name in enumerate(names)
        ),
        "line_text",
    )
    dtypes = REQUIRED_FIELDS | OPTIONAL_FIELDS
    cast_types = {
        name: dtypes[name] for name in names if dtypes.get(name) in _TYPE_PATTERNS
    }
    errors = [
        F.when(~F.col(name).rlike(_TYPE_PATTERNS[dtype]), f"bad_{name}")
        for name, dtype in cast_types.items()
    ]
    cast_columns = {
        name: F.col(name).try_cast(dtype) for name, dtype in cast_types.items()
    }
    return fields.withColumn(
        "reason", prevent_inlining(F.coalesce(*errors))
    ).withColumns(cast_columns)


def infer_column_types(lines: DataFrame, header: str = EXPORT_HEADER) -> DataFrame:
    """Count empty, integer, decimal and text values per ``file_id`` and column, and infer the column type."""
    names = header.split("|")
    split_lines = _split_lines(lines, len(names)).select(
        "file_id", is_data_line(header).alias("is_data"), "fields"
    )
    exploded = split_lines.select(
        "*", F.posexplode(F.lit(names)).alias("field_no", "column_name")
    )
    value = F.coalesce(F.get("fields", "field_no"), F.lit(""))
    value_type = (
        F.when(~F.col("is_data"), "skipped")
        .when(value == "", "empty")
        .when(~value.rlike(_TYPE_PATTERNS["double"]), "text")
        .when(value.contains("."), "decimal")
        .otherwise("integer")
    )
    counts = (
        exploded.withColumn("kind", prevent_inlining(value_type))
        .groupBy("file_id", "column_name")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in ("empty", "integer", "decimal", "text")
            )
        )
    )
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(F.col("n_decimal") > 0, "double")
        .when(F.col("n_integer") > 0, "integer")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def restore_export_files(lines: DataFrame, path: str) -> str:
    """Write archived lines unchanged to text files and return the output directory. Line order does not matter."""
    table = StoredTable(lines.sparkSession, path, file_format="text")
    table.replace(lines.select("line_text"))
    return table.folders()[0]


def _is_header() -> Column:
    """Return a predicate matching header lines, which consist of column names including ``PtID``."""
    return F.col("line_text").rlike(
        r"(?i)\A(?=[a-z])(?!.*\|[0-9|-])(?:.*\|)?PtID(?:\||\z)"
    )


def _validate_headers(lines: DataFrame, header: str) -> DataFrame:
    """Fail on a header with a mismatched column at any position, which would map values to the wrong channels."""
    line = F.lower("line_text")
    expected = F.lit(header.lower())
    is_mismatch = (
        _is_header() & ~F.startswith(line, expected) & ~F.startswith(expected, line)
    )
    message = F.concat(
        F.lit(f"expected the export header {header} but found "), "line_text"
    )
    validated_line = F.when(is_mismatch, F.raise_error(message)).otherwise(
        F.col("line_text")
    )
    return lines.select(prevent_inlining(validated_line).alias("line_text"))


def _split_lines(lines: DataFrame, n_fields: int) -> DataFrame:
    return lines.withColumn("fields", F.split("line_text", r"\|", n_fields + 1))


def _column_name(title: str) -> str:
    name = re.sub(r"\W", "_", title.lower())
    return _COLUMN_RENAMES.get(name, name)
