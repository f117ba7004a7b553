"""Build small parameter tables from in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(rows: Iterable[Mapping], schema: str | StructType) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema. Missing fields become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(_parse_schema(schema)))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so reading it does not start a Python worker."""
    schema = _parse_schema(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def _parse_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
