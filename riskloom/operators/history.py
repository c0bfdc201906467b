"""Point-in-time customer metrics as of the end of each month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    try_divide,
    unix_micros,
    zeroifnull,
)

from riskloom.functions.times import utc_month
from riskloom.operators.totals import spending_metric_exprs, spending_agg_exprs
from riskloom.schema import CUSTOMER_ID_COL, TRANSACTION_TIME_COL
from riskloom.sources.local import collect_bounded

# Number of months in the years 1 to 9999.
_MAX_MONTHS = 12 * 9_999


def monthly_rfm(transactions: DataFrame) -> DataFrame:
    """Compute cumulative RFM metrics per customer for each month that has transactions.

    Customers appear from their first month onward, including months in which they were inactive.
    Transactions are pre-aggregated by customer and month before computing running totals, so each
    window partition has at most one row per calendar month.
    """
    timestamped = transactions.filter(col(TRANSACTION_TIME_COL).isNotNull())
    timestamped = timestamped.withColumn(
        "month_start", utc_month(col(TRANSACTION_TIME_COL))
    )
    month_ends = timestamped.groupBy("month_start").agg(
        unix_micros(F.max(TRANSACTION_TIME_COL)).alias("micros")
    )
    snapshot_micros = sorted(
        row.micros for row in collect_bounded(month_ends, _MAX_MONTHS, "months")
    )
    timestamps_sql = ", ".join(
        f"timestamp_micros({value})" for value in snapshot_micros
    )
    snapshots = expr(f"cast(array({timestamps_sql}) as array<timestamp>)")

    valid_transactions = timestamped.filter(col(CUSTOMER_ID_COL).isNotNull())
    monthly_totals = valid_transactions.groupBy(CUSTOMER_ID_COL, "month_start").agg(
        *spending_agg_exprs()
    )
    cumulative_totals = _running_totals(monthly_totals)

    # Forward-fill a month's totals to every snapshot before the customer's next active month. That
    # month's last transaction time is after all earlier snapshots and at or before its own.
    applicable_snapshots = F.filter(
        snapshots,
        lambda ts: (ts >= col("last_time"))
        & coalesce(ts < col("next_time"), lit(True)),
    )
    snapshot = col("snapshot")
    return cumulative_totals.withColumn(
        "snapshot", explode(applicable_snapshots)
    ).select(
        utc_month(snapshot).alias("month_start"),
        CUSTOMER_ID_COL,
        *spending_metric_exprs(snapshot),
    )


def _running_totals(monthly_totals: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("month_start")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # Parallel variance update: add the month's squared deviations plus a term for the mean shift.
    prior_count = F.sum("amounts").over(preceding_window)
    month_count = col("amounts")
    delta = try_divide("monetary", month_count) - try_divide(
        F.sum("monetary").over(preceding_window), prior_count
    )
    correction = (
        delta * delta * try_divide(prior_count, prior_count + month_count) * month_count
    )
    increments = monthly_totals.withColumn(
        "squares", col("squares") + zeroifnull(correction)
    )
    return increments.select(
        CUSTOMER_ID_COL,
        "last_time",
        lead("last_time").over(customer_window).alias("next_time"),
        *[
            F.sum(n).over(running_window).alias(n)
            for n in ("frequency", "amounts", "monetary", "squares")
        ],
    )
