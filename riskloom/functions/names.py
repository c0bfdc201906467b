"""Helpers for accessing columns whose names are derived from data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.types import NumericType

from riskloom.functions.numbers import finite
from riskloom.schema import require_columns


class ExactColumns:
    """DataFrame wrapper that looks up columns by exact, case-sensitive name.

    Category and channel values become column names, so names can contain dots and backticks or
    differ only by case, which Spark treats as ambiguous. ``frame`` is the same DataFrame with
    positional column names, and ``table[name]`` returns the corresponding column of ``frame``.
    """

    def __init__(self, df: DataFrame):
        self._slots = {name: f"_{position}" for position, name in enumerate(df.columns)}
        if len(self._slots) < len(df.columns):
            raise ValueError(f"column names must be distinct, got {df.columns}")
        self.frame = df.toDF(*self._slots.values())

    def __contains__(self, name: str) -> bool:
        return name in self._slots

    def __getitem__(self, name: str) -> Column:
        require_columns(self._slots, [name], "the table")
        return col(self._slots[name])

    def pick(
        self, names: Iterable[str], derived: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Select the named columns in the given order, followed by the ``derived`` columns."""
        return self._project(
            {**{name: self[name] for name in names}, **(derived or {})}
        )

    def assign(self, columns: Mapping[str, Column]) -> DataFrame:
        """Return all columns, with those in ``columns`` replaced in place or appended."""
        return self._project({**self._slots, **columns})

    def finite_values(self, names: Iterable[str]) -> DataFrame:
        """Unpivot finite values to ``(position, value)`` rows; ``position`` indexes ``names``."""
        values = array(*[self[name] for name in names]).cast("array<double>")
        unpivoted = self.frame.select(posexplode(values).alias("position", "value"))
        return unpivoted.filter(finite(col("value")).isNotNull())

    def _project(self, columns: Mapping[str, Column | str]) -> DataFrame:
        return self.frame.select(*columns.values()).toDF(*columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Append ``_`` to names that collide case-insensitively so they can be written to Parquet."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
