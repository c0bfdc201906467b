"""Imputation and standardization. A value is missing if it is null, NaN or infinite."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    lit,
    size,
    stddev_pop,
)

from riskloom.functions.names import ExactColumns
from riskloom.functions.numbers import finite
from riskloom.operators.quantiles import Quantiles, exact_quantiles
from riskloom.schema import is_count_feature


@dataclass(frozen=True)
class Feature:
    """A feature column and its fitted imputation and scaling parameters."""

    name: str
    median: float = 0.0
    mean: float = 0.0
    scale: float = 1.0

    def filled(self, value: Column) -> Column:
        """Replace a missing value with the median, without scaling."""
        return coalesce(finite(value), lit(self.median))

    def scaled(self, value: Column) -> Column:
        """Standardize the value using the fitted mean and scale."""
        return (
            value
            if (self.mean, self.scale) == (0, 1)
            else (value - self.mean) / self.scale
        )

    def prepared(self, value: Column) -> Column:
        """Impute and then standardize the value for use as a model input."""
        return self.scaled(self.filled(value))


def to_raw_units(
    features: Sequence[Feature], upstream_features: Sequence[Feature]
) -> list[Feature]:
    """Convert features fitted on data preprocessed by ``upstream_features`` to accept raw values."""
    upstream_by_name = {feature.name: feature for feature in upstream_features}

    def compose(first: Feature, second: Feature) -> Feature:
        mean = first.mean + second.mean * first.scale
        return Feature(second.name, first.median, mean, first.scale * second.scale)

    return [
        compose(upstream_by_name[f.name], f) if f.name in upstream_by_name else f
        for f in features
    ]


def fit_medians(
    df: DataFrame,
    columns: Sequence[str],
    quantile_fn: Callable[..., Quantiles] = exact_quantiles,
) -> list[Feature]:
    """Fit each column's median, defaulting to 0 for a column without finite values."""
    medians = quantile_fn(df, columns, [0.5])
    return [Feature(name, *medians.get(name, [0.0])) for name in columns]


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> list[Feature]:
    """Fit each column's mean and population stddev. A constant column scales to exactly 0."""
    grouped = ExactColumns(df).finite_values(columns).groupBy("position")
    stats = grouped.agg(
        avg("value"), stddev_pop("value"), F.min("value"), F.max("value")
    )
    scaling_params = {
        position: (mean, stddev) if low < high and stddev > 0 else (low, 1.0)
        for position, mean, stddev, low, high in stats.collect()
    }
    return [
        Feature(name, 0.0, *scaling_params.get(index, ()))
        for index, name in enumerate(columns)
    ]


def fit_features(df: DataFrame, columns: Sequence[str]) -> list[Feature]:
    """Fit medians for all columns, then fit scaling on the imputed non-count columns."""
    medians = fit_medians(df, columns)
    to_scale = [feature for feature in medians if not is_count_feature(feature.name)]
    scalings = fit_scaling(
        fill_missing(df, to_scale), [feature.name for feature in to_scale]
    )
    scaling_params = {
        feature.name: (feature.mean, feature.scale) for feature in scalings
    }
    return [Feature(f.name, f.median, *scaling_params.get(f.name, ())) for f in medians]


def fill_missing(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Cast the feature columns to double and impute missing values with the median."""
    return _transform_columns(
        df, {feature.name: feature.filled for feature in features}
    )


def standardize(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Standardize the feature columns. Missing values become null."""
    table = ExactColumns(df)
    return table.assign({f.name: f.scaled(finite(table[f.name])) for f in features})


def impute_and_scale(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Impute and then standardize the feature columns."""
    return _transform_columns(
        df, {feature.name: feature.prepared for feature in features}
    )


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return _transform_columns(df, dict.fromkeys(columns, finite))


def with_missing_count(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column counting each row's missing values across ``columns``."""
    table = ExactColumns(df)
    finite_values = array_compact(array(*[finite(table[column]) for column in columns]))
    return table.assign({output_col: len(columns) - size(finite_values)})


def aligned_values(
    table: ExactColumns | Mapping[str, Column], features: Sequence[Feature]
) -> list[Column]:
    """Return the feature columns in model order, matched by exact name. Absent columns are 0."""
    return [table[f.name] if f.name in table else lit(0.0) for f in features]


def assemble_feature_vector(
    features: Sequence[Feature], values: Sequence[Column]
) -> Column:
    """Build the preprocessed model input array from raw ``values`` given in feature order."""
    return array(
        *[f.prepared(value) for f, value in zip(features, values, strict=True)]
    )


def align(df: DataFrame, features: Sequence[Feature], keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns followed by the features, cast to double but not preprocessed."""
    table = ExactColumns(df)
    feature_values = zip(features, aligned_values(table, features))
    return table.pick(
        keep, {feature.name: value.cast("double") for feature, value in feature_values}
    )


def _transform_columns(
    df: DataFrame, transforms: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    table = ExactColumns(df)
    return table.assign(
        {name: transform(table[name]) for name, transform in transforms.items()}
    )
