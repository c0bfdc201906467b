"""Distributed quantile computation for columns of any size.

Spark's exact ``percentile`` collects every distinct value in one task. This module locates the
target ranks by iterative histogram refinement instead. The first pass counts values in log-scale
cells (histogram bins), and each later pass splits only the cells that contain a target rank. A rank
is resolved once it is the minimum or maximum of its cell, or the cell's values are all equal. This
usually takes two passes and never more than four, because an initial cell spans fewer than 2**47
doubles. All columns are processed in the same passes, and only per-cell aggregates are shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    floor,
    lit,
    log2,
    signum,
    transform,
)

from riskloom.functions.names import ExactColumns
from riskloom.functions.numbers import double_array_literal

QUARTILES = (0.25, 0.5, 0.75)

_CELLS_PER_SPLIT = 2**16

# Quantiles by column name. A column without finite values has no entry.
Quantiles = dict[str, list[float]]


class _ValueRange(NamedTuple):
    """An inclusive value range of one column; ``skipped`` counts the values below ``low``."""

    column: str
    low: float
    high: float
    skipped: int


@dataclass
class _QuantileSearch:
    """Search state for one column: the target positions and the resolved values at adjacent ranks."""

    positions: list[float]
    slack: float
    found: dict[int, float] = field(default_factory=dict)

    def settle(self, cell: _ValueRange, value_count: int) -> list[int]:
        """Record the ranks this cell resolves; return its unresolved ranks, relative to its start."""
        ranks = {
            round_fn(pos)
            for pos in self.positions
            for round_fn in (math.floor, math.ceil)
        }
        unresolved_ranks = []
        for rank in ranks:
            local_rank = rank - cell.skipped
            if not 0 <= local_rank < value_count:
                continue
            if local_rank == value_count - 1:
                self.found[rank] = cell.high
            elif local_rank == 0 or cell.low == cell.high or value_count <= self.slack:
                self.found[rank] = cell.low
            else:
                unresolved_ranks.append(local_rank)
        return unresolved_ranks

    def quantiles(self) -> list[float]:
        """Return the interpolated value at each position. All ranks must already be resolved."""

        def interpolate(position: float) -> float:
            lower = self.found[math.floor(position)]
            upper = self.found[math.ceil(position)]
            weight = position % 1
            return lower if lower == upper else lower * (1 - weight) + upper * weight

        return [interpolate(position) for position in self.positions]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> Quantiles:
    """Compute the exact quantiles of each column's finite values.

    For each q in ``shares``, the quantile is at zero-based position q * (n - 1) of the n sorted
    values. Fractional positions are interpolated linearly.
    """
    return _compute_quantiles(
        df, columns, shares, rank_error=0.0, cells_per_doubling=64
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    rank_error: float = 0.001,
) -> Quantiles:
    """Compute quantiles to within ``rank_error * n`` ranks, usually in a single pass.

    The initial cells are finer, and a cell with at most ``rank_error * n`` values is not split.
    """
    return _compute_quantiles(df, columns, shares, rank_error, cells_per_doubling=512)


def _compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    rank_error: float,
    cells_per_doubling: int,
) -> Quantiles:
    table, value = ExactColumns(df), col("value")
    # The offset makes log2 of even the smallest double positive, so signed cell ids sort by value.
    magnitude = floor((log2(F.abs(value)) + 1075) * cells_per_doubling)
    ranges = [_ValueRange(name, -math.inf, math.inf, 0) for name in columns]
    cells = _find_cells_at_ranks(
        table.finite_values(columns),
        cell=coalesce(signum(value).cast("long") * magnitude, lit(0)),
        wanted=lambda size: transform(
            double_array_literal(shares), lambda q: q * (size - 1)
        ),
    )
    searches = {
        columns[cell.position]: _QuantileSearch(
            [q * (cell.size - 1) for q in shares], slack=rank_error * cell.size
        )
        for cell in cells
    }
    while pending := _narrow_ranges(ranges, cells, searches):
        ranges, cells = list(pending), _split_ranges(table, pending)
    return {name: search.quantiles() for name, search in searches.items()}


def _find_cells_at_ranks(
    values_df: DataFrame, cell: Column, wanted: Callable[[Column], Column]
) -> list[Row]:
    """Build a histogram per ``position`` and collect the few cells that contain a target rank."""
    histogram_df = values_df.groupBy("position", cell.alias("cell")).agg(
        count("*").alias("held"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    position_window = Window.partitionBy("position")
    cumulative_df = histogram_df.withColumns(
        {
            "first": F.sum("held").over(position_window.orderBy("cell")) - col("held"),
            "size": F.sum("held").over(position_window),
        }
    )
    first_rank = col("first")
    value_count = col("held")
    has_target = exists(
        wanted(col("size")),
        lambda pos: (pos > first_rank - 1) & (pos < first_rank + value_count),
    )
    return cumulative_df.filter(has_target).collect()


def _narrow_ranges(
    ranges: list[_ValueRange], cells: list[Row], searches: dict[str, _QuantileSearch]
) -> dict[_ValueRange, list[int]]:
    """Update the searches from the cells; return the ranges to split and their unresolved ranks."""
    pending = {}
    for cell in cells:
        column, _, _, rank_offset = ranges[cell.position]
        cell_range = _ValueRange(column, cell.low, cell.high, rank_offset + cell.first)
        if unresolved_ranks := searches[column].settle(cell_range, cell.held):
            pending[cell_range] = unresolved_ranks
    return pending


def _split_ranges(
    table: ExactColumns, pending: dict[_ValueRange, list[int]]
) -> list[Row]:
    """Split each pending range into equal-width cells and return those containing its ranks."""
    position = col("position")
    value = col("value")
    low = double_array_literal([value_range.low for value_range in pending])[position]
    high = double_array_literal([value_range.high for value_range in pending])[position]
    return _find_cells_at_ranks(
        table.finite_values([value_range.column for value_range in pending]).filter(
            value.between(low, high)
        ),
        cell=floor((value - low) / (high - low) * _CELLS_PER_SPLIT),
        wanted=lambda _: double_array_literal(list(pending.values()))[position],
    )
