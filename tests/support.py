"""Test helpers for comparing tables and running DuckDB SQL over a data directory."""

import datetime
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

CSV_HEADER = (
    "TransactionId,CustomerId,TransactionStartTime,Amount,Value,"
    "ProductCategory,ChannelId,FraudResult"
)


def get_data_folder(name: str) -> str:
    """Return the path to a test data directory, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order (float tolerance 1e-9)."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    assert_same_rows(to_row_tuples(actual), to_row_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order (float tolerance 1e-9)."""
    actual = to_row_tuples(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(left, right), f"{left} != {right}"


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples, with timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive score with every negative score."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(((diffs > 0).sum() + (diffs == 0).sum() / 2) / diffs.size)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string without a time zone as a UTC datetime."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return str([(field.name, _type_name(field.type)) for field in data_type])
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
