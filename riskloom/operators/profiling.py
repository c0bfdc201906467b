"""Data profiling summaries. Statistics ignore null, NaN and infinite values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    inline,
    least,
    lit,
    nanvl,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from riskloom.functions.names import ExactColumns, numeric_columns
from riskloom.functions.numbers import (
    double_array_literal,
    finite,
    bucket_index,
    safe_divide,
)
from riskloom.functions.times import utc_date
from riskloom.operators.quantiles import Quantiles
from riskloom.operators.ranking import top_n_rows
from riskloom.sources.storage import materialize

# A box plot's fences lie this many interquartile ranges outside the quartiles.
WHISKER_IQR_MULTIPLIER = 1.5


def table_overview(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, non-missing count and the table shape."""
    return _aggregate_to_rows(df, _overview_agg(df))


def _overview_agg(df: DataFrame) -> Column:
    table = ExactColumns(df)

    def describe_field(position: int, field: StructField) -> Column:
        value = table[field.name]
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = nanvl(value, lit(None))
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(isinstance(field.dataType, NumericType)).alias("is_numeric"),
            count(value).alias("filled_count"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return array(
        *[
            describe_field(*indexed_field)
            for indexed_field in enumerate(df.schema, start=1)
        ]
    )


def missing_counts(overview: DataFrame) -> DataFrame:
    """Compute the count and percentage of null or NaN values per column of a ``table_overview``."""
    missing = col("row_count") - col("filled_count")
    return overview.select(
        "column_name",
        "row_count",
        missing.alias("missing_count"),
        safe_divide(100 * missing, col("row_count")).alias("missing_pct"),
    )


def missing_report(overview: DataFrame, column_count: int) -> DataFrame:
    """Rank the columns of a ``table_overview`` that have missing values, most missing first."""
    incomplete_columns = (
        missing_counts(overview).filter(col("missing_count") > 0).drop("row_count")
    )
    return top_n_rows(
        incomplete_columns,
        [desc("missing_count"), "column_name"],
        column_count,
        "place",
    )


def preview(df: DataFrame, sort_cols: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first rows ordered by ``sort_cols``, then by all other columns for determinism."""
    table = ExactColumns(df)
    sort_keys = dict.fromkeys(
        name for name in (*sort_cols, *df.columns) if name in table
    )
    first_rows = top_n_rows(
        table.frame,
        [table[name].asc_nulls_last() for name in sort_keys],
        rows,
        "row_no",
    )
    return first_rows.select("row_no", *table.frame.columns).toDF("row_no", *df.columns)


def numeric_summary(df: DataFrame, quartiles: Quantiles) -> DataFrame:
    """Return count, mean, sample stddev, min, max and the given quartiles per numeric column."""
    return _aggregate_to_rows(df, _numeric_summary_agg(df, quartiles))


def _numeric_summary_agg(df: DataFrame, quartiles: Quantiles) -> Column:
    def summarize(name: str, value: Column) -> dict[str, Column]:
        return {
            "value_count": count(value),
            "mean": avg(value),
            "std": stddev_samp(value),
            "minimum": F.min(value),
            **_quartile_columns(quartiles, name),
            "maximum": F.max(value),
        }

    return _aggregate_per_column(df, numeric_columns(df), summarize)


def boxplot_stats(
    df: DataFrame, columns: Sequence[str], quartiles: Quantiles
) -> DataFrame:
    """Compute box plot statistics for each column: quartiles, whiskers and outlier counts."""
    return _aggregate_to_rows(df, _boxplot_agg(df, columns, quartiles))


def _boxplot_agg(df: DataFrame, columns: Sequence[str], quartiles: Quantiles) -> Column:
    def summarize(name: str, value: Column) -> dict[str, Column]:
        quartile_cols = _quartile_columns(quartiles, name)
        low, high = _fences(quartile_cols)
        return {
            "value_count": count(value),
            **quartile_cols,
            "whisker_low": least(F.min(when(value >= low, value)), quartile_cols["q1"]),
            "whisker_high": greatest(
                F.max(when(value <= high, value)), quartile_cols["q3"]
            ),
            "outliers_low": count_if(value < low),
            "outliers_high": count_if(value > high),
        }

    return _aggregate_per_column(df, columns, summarize)


def describe_columns(
    df: DataFrame, boxplot_cols: Sequence[str], quartiles: Quantiles
) -> list[DataFrame]:
    """Compute ``table_overview``, ``numeric_summary`` and ``boxplot_stats`` in one scan."""
    aggs = [
        _overview_agg(df),
        _numeric_summary_agg(df, quartiles),
        _boxplot_agg(df, boxplot_cols, quartiles),
    ]
    aliased_aggs = [agg.alias(f"part{index}") for index, agg in enumerate(aggs)]
    summaries = materialize(ExactColumns(df).frame.agg(*aliased_aggs))
    return [summaries.select(inline(name)) for name in summaries.columns]


def find_outliers(
    df: DataFrame, columns: Sequence[str], quartiles: Quantiles, keep: Sequence[str]
) -> DataFrame:
    """Return one row per value outside the IQR fences, with the source row's ``keep`` columns."""
    table = ExactColumns(df)

    def classify_value(name: str) -> Column:
        value = finite(table[name])
        low, high = _fences(_quartile_columns(quartiles, name))
        return struct(
            lit(name).alias("column_name"),
            value.alias("outlier_value"),
            when(value < low, "low").when(value > high, "high").alias("side"),
        )

    passthrough_cols = [table[name].alias(name) for name in keep]
    unpivoted = table.frame.select(
        *passthrough_cols, inline(array(*map(classify_value, columns)))
    )
    return unpivoted.filter(col("side").isNotNull())


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count values in equal-width bins, including empty ones. The last bin is right-inclusive."""
    values = ExactColumns(df).finite_values([column])
    edges = bin_edges(*values.agg(F.min("value"), F.max("value")).first(), bins)
    return _fill_empty_bins(
        values.select(bucket_index("value", edges[1:-1]), lit(1)), edges
    )


def bin_edges(low: float | None, high: float | None, bins: int = 50) -> list[float]:
    """Return equal-width bin edges. A zero-width range is padded by 0.5; no data gives no bins."""
    if low is None:
        return [0.0]
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + index * (high - low) / bins for index in range(bins)] + [high]


def class_balance(df: DataFrame, column: str, weight: Column | int = 1) -> DataFrame:
    """Compute each class's row count and percentage of all rows. Classes 0 and 1 always appear."""
    default_classes = df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    weighted_rows = df.select(column, lit(weight).alias("hit")).union(default_classes)
    counts = weighted_rows.groupBy(column).agg(F.sum("hit").alias("row_count"))
    total_count = F.sum("row_count").over(Window.partitionBy(lit(0)))
    shares = counts.withColumn(
        "share_pct", safe_divide(100 * col("row_count"), total_count)
    )
    return shares.filter(col(column).isNotNull())


def top_values(
    df: DataFrame, column: str, limit: int = 10, weight: Column | int = 1
) -> DataFrame:
    """Return the most frequent non-null values with their row counts, breaking ties by value."""
    non_null_df = df.filter(col(column).isNotNull())
    counts = non_null_df.groupBy(column).agg(F.sum(lit(weight)).alias("row_count"))
    return top_n_rows(counts, [desc("row_count"), column], limit, "place")


def mean_by_class(df: DataFrame, class_col: str, amount_col: str) -> DataFrame:
    """Compute the count and mean of the finite amounts for each non-null class."""
    return (
        df.filter(col(class_col).isNotNull())
        .groupBy(class_col)
        .agg(*_amount_aggregates(amount_col))
    )


def daily_volume(df: DataFrame, time_col: str) -> DataFrame:
    """Count rows per UTC date. Dates without rows are omitted."""
    timestamped = df.filter(col(time_col).isNotNull())
    by_date = timestamped.groupBy(utc_date(col(time_col)).alias("transaction_date"))
    return by_date.agg(count("*").alias("row_count"))


def describe_groups(
    df: DataFrame,
    class_col: str,
    category_col: str,
    time_col: str,
    amount_col: str,
    edges: Sequence[float],
) -> list[DataFrame]:
    """Compute class balance, class means, top categories, daily volume and histogram in one scan."""
    bin_index = when(
        finite(col(amount_col)).isNotNull(), bucket_index(amount_col, edges[1:-1])
    )
    transaction_date = utc_date(col(time_col)).alias("transaction_date")
    keyed = df.select(
        amount_col, class_col, category_col, transaction_date, bin_index.alias("bin_no")
    )
    keys = keyed.columns[1:]
    row_count = col("row_count")
    grouped = keyed.groupingSets([[key] for key in keys], *keys)
    aggs = [count("*").alias("row_count"), *_amount_aggregates(amount_col)]
    summaries = materialize(
        grouped.agg((grouping(class_col) == 0).alias("by_flag"), *aggs)
    )

    def select_grouping_set(key: str, *columns: str) -> DataFrame:
        return summaries.filter(col(key).isNotNull()).select(key, *columns)

    return [
        class_balance(summaries.filter("by_flag"), class_col, row_count),
        select_grouping_set(class_col, "amount_count", "mean_amount"),
        top_values(summaries, category_col, weight=row_count),
        select_grouping_set("transaction_date", "row_count"),
        _fill_empty_bins(select_grouping_set("bin_no", "row_count"), edges),
    ]


def _amount_aggregates(amount_col: str) -> list[Column]:
    value = finite(col(amount_col))
    return [count(value).alias("amount_count"), avg(value).alias("mean_amount")]


def _fill_empty_bins(bin_counts: DataFrame, edges: Sequence[float]) -> DataFrame:
    empty_bins = bin_counts.sparkSession.range(
        len(edges) - 1, numPartitions=1
    ).selectExpr("int(id)", "0")
    grouped = bin_counts.union(empty_bins).toDF("bin_no", "hit").groupBy("bin_no")
    bin_index = col("bin_no")
    return grouped.agg(F.sum("hit").alias("row_count")).select(
        bin_index,
        double_array_literal(edges)[bin_index].alias("bin_start"),
        double_array_literal(edges)[bin_index + 1].alias("bin_end"),
        "row_count",
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[str, Column], Mapping[str, Column]],
) -> Column:
    """Build an aggregate over finite values that returns an array with one struct per column."""
    table = ExactColumns(df)

    def build_summary_struct(name: str) -> Column:
        statistics = {"column_name": lit(name), **summarize(name, finite(table[name]))}
        return struct(
            *[value.alias(stat_name) for stat_name, value in statistics.items()]
        )

    return array(*map(build_summary_struct, columns))


def _aggregate_to_rows(df: DataFrame, agg_expr: Column) -> DataFrame:
    return ExactColumns(df).frame.agg(agg_expr.alias("rows")).select(inline("rows"))


def _quartile_columns(quartiles: Quantiles, name: str) -> dict[str, Column]:
    values = quartiles.get(name, [None] * 3)
    return {
        stat_name: lit(q).cast("double")
        for stat_name, q in zip(("q1", "median", "q3"), values)
    }


def _fences(quartile_cols: Mapping[str, Column]) -> tuple[Column, Column]:
    margin = WHISKER_IQR_MULTIPLIER * (quartile_cols["q3"] - quartile_cols["q1"])
    return quartile_cols["q1"] - margin, quartile_cols["q3"] + margin
