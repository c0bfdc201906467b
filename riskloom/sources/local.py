"""Move small fitted values between the driver and Spark, with an explicit limit on collects."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooManyRowsError(ValueError):
    """Raised when data that must be small, such as a vocabulary or model, exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising rather than truncating if there are over ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"expected at most {limit:,} {description}, found more")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence] | pa.Table, schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side values.

    It is written as one file and, being built from Arrow, is read without a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not isinstance(rows, pa.Table):
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        rows = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(rows, schema).coalesce(1)
