"""Global row numbering without sorting the whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from riskloom.sources.storage import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, row_number_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        row_number_col, row_number().over(Window.orderBy(*order_by))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Add a 1-based row number: the range partition's offset plus the row's index within it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(row_number_col, monotonically_increasing_id())
    )
    partition_id = shiftright(row_number_col, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    local_index = col(row_number_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized_df.withColumn(
        row_number_col, lit(offsets)[partition_id] + local_index
    )
