"""Customer segmentation by recency, frequency and monetary value (RFM), and proxy labelling.

The data has no ground-truth default labels, so the least engaged segment is a proxy for high risk.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lag, least, lit, try_divide

from riskloom.functions.names import ExactColumns
from riskloom.functions.numbers import double_array_literal, round_half_even
from riskloom.operators import preprocessing
from riskloom.operators.clustering import LloydSolver, kmeans, nearest_centre
from riskloom.operators.preprocessing import Feature
from riskloom.operators.ranking import top_n_rows
from riskloom.schema import CUSTOMER_ID_COL, LABEL_COL, RFM_COLS, SEED, require_columns
from riskloom.session import cached
from riskloom.sources.local import create_local_df

NUM_SEGMENTS = 3

_LOG_RFM_COLUMNS = ("recency", "frequency_log", "monetary_log")


@dataclass(frozen=True)
class Segmentation:
    """The three clustering features and each segment's centroid in standardized units."""

    axes: Sequence[Feature]
    centres: Mapping[int, Sequence[float]]

    @classmethod
    def fit(cls, customers: DataFrame, seed: int = SEED) -> "Segmentation":
        """Fit k-means. Segment ids start at 0, ordered by mean recency, frequency and monetary."""
        features = preprocessing.fit_features(customers, rfm_columns(customers.columns))
        with cached(_points(customers, features, keep=[CUSTOMER_ID_COL])) as points_df:
            clusters = kmeans(points_df, RFM_COLS, NUM_SEGMENTS, seed=seed)
        # Round so that floating-point summation error does not break ties between equal means.
        order = np.lexsort(clusters.means.round(12).T[::-1])
        return cls(features, dict(enumerate(clusters.centres[order].tolist())))

    def place(self, table: ExactColumns) -> tuple[Column, Column]:
        """Return each row's nearest segment (lowest id on ties) and its squared distance."""
        segment_ids = sorted(self.centres)
        nearest_index, squared_distance = nearest_centre(
            list(self.values(table, standard_units=True).values()),
            double_array_literal([self.centres[segment] for segment in segment_ids]),
            len(segment_ids),
        )
        return lit(segment_ids)[nearest_index].cast("long"), squared_distance

    def assign(self, customers: DataFrame) -> DataFrame:
        """Append ``segment`` and ``squared_distance`` without refitting."""
        table = ExactColumns(customers)
        segment, squared_distance = self.place(table)
        return table.assign({"segment": segment, "squared_distance": squared_distance})

    def refine(self, customers: DataFrame) -> DataFrame:
        """Refit the centroids on new customers, preserving ids. Return one row per segment."""
        segment_ids = sorted(self.centres)
        initial_centroids = np.array(
            [self.centres[segment] for segment in segment_ids], float
        )
        with cached(_points(customers, self.axes)) as points_df:
            solver = LloydSolver(points_df, RFM_COLS, len(segment_ids))
            (last_step,), iterations = solver.converge([initial_centroids])
            (clusters,) = solver.assign([last_step.means])
        segment_stats = zip(
            segment_ids,
            clusters.centres.tolist(),
            clusters.sizes.tolist(),
            clusters.costs.tolist(),
        )
        return create_local_df(
            customers.sparkSession,
            [
                (segment, *centroid, size, cost, iterations)
                for segment, centroid, size, cost in segment_stats
            ],
            "segment long, recency double, frequency double, monetary double, "
            "customers long, squared_distance double, rounds int",
        )

    def profile(self, customers: DataFrame, standard_units: bool = False) -> DataFrame:
        """Return each non-empty segment's size and imputed feature means, rounded to 2 decimals."""
        table = ExactColumns(customers)
        segment, _ = self.place(table)
        values = self.values(table, standard_units).values()
        means = [
            round_half_even(avg(value), 2).alias(name)
            for name, value in zip(RFM_COLS, values)
        ]
        grouped = table.frame.groupBy(segment.alias("segment"))
        return grouped.agg(F.count("*").alias("customers"), *means)

    def score(self, customers: DataFrame, standard_units: bool = False) -> DataFrame:
        """Return the ``profile`` with disengagement scores and the riskiest segment flagged."""
        return score_segments(
            self.profile(customers, standard_units), len(self.centres)
        )

    def values(self, table: ExactColumns, standard_units: bool) -> dict[str, Column]:
        """Return the three imputed feature columns, standardized if ``standard_units`` is set."""
        preprocess = Feature.prepared if standard_units else Feature.filled
        return {
            feature.name: preprocess(feature, table[feature.name])
            for feature in self.axes
        }


@dataclass(frozen=True)
class Labelling:
    """A segmentation fitted on one table, with the segment scores that determine the proxy label."""

    segmentation: Segmentation
    standard_units: bool
    segments: Sequence[Row]
    report: DataFrame

    @classmethod
    def fit(
        cls, customers: DataFrame, standard_units: bool = False, seed: int = SEED
    ) -> "Labelling":
        """Cluster the customers and score the segments in original or standardized units."""
        segmentation = Segmentation.fit(customers, seed)
        scored_df = segmentation.score(customers, standard_units)
        segment_rows = sorted(scored_df.collect())
        report_df = create_local_df(
            customers.sparkSession, segment_rows, scored_df.schema
        )
        return cls(segmentation, standard_units, segment_rows, report_df)

    @property
    def unreliable(self) -> list[int]:
        """The ids of segments whose score is not a valid measure of inactivity."""
        return [row.segment for row in self.segments if row.unreliable]

    def label(self, customers: DataFrame) -> DataFrame:
        """Append ``is_high_risk``, leaving all other columns unchanged."""
        table = ExactColumns(customers)
        segment, _ = self.segmentation.place(table)
        return table.assign(
            {LABEL_COL: self._look_up(segment, "is_riskiest").cast("int")}
        )

    def explain(self, customers: DataFrame) -> DataFrame:
        """Return each customer's clustering features (as scored), segment, score and label."""
        table = ExactColumns(customers)
        segment, _ = self.segmentation.place(table)
        return table.pick(
            [CUSTOMER_ID_COL],
            {
                **self.segmentation.values(table, self.standard_units),
                "segment": segment,
                "segment_score": self._look_up(segment, "segment_score").cast("double"),
                LABEL_COL: self._look_up(segment, "is_riskiest").cast("int"),
            },
        )

    def balance(self) -> DataFrame:
        """Return the class balance: the count and percentage of clustered customers per label."""
        counts = [0, 0]
        for row in self.segments:
            counts[row.is_riskiest] += row.customers
        rows = [
            (label, count, 100 * count / max(sum(counts), 1))
            for label, count in enumerate(counts)
        ]
        schema = f"{LABEL_COL} int, customers long, share_pct double"
        return create_local_df(self.report.sparkSession, rows, schema)

    def _look_up(self, segment: Column, field: str) -> Column:
        value_by_segment = {row.segment: row[field] for row in self.segments}
        return lit([value_by_segment.get(i) for i in range(NUM_SEGMENTS)])[
            segment.cast("int")
        ]


def rfm_columns(columns: Sequence[str]) -> Sequence[str]:
    """Return the clustering columns, falling back to both log columns if a raw one is missing."""
    if set(RFM_COLS) <= set(columns):
        return RFM_COLS
    require_columns(
        columns, _LOG_RFM_COLUMNS, f"a feature table without all of {list(RFM_COLS)}"
    )
    return _LOG_RFM_COLUMNS


def score_segments(profile_df: DataFrame, num_segments: int) -> DataFrame:
    """Score up to ``num_segments`` rows as R + 1/(F + 1) + 1/(M + 1) and flag the highest.

    The reciprocals have a pole at -1, which standardized means can reach. At or below -1 the
    score no longer increases with inactivity, so the row is flagged ``unreliable``.
    """
    recency, frequency, monetary = map(col, RFM_COLS)

    def inactivity_term(mean: Column) -> Column:
        return coalesce(try_divide(lit(1.0), mean + 1), lit(math.inf))

    score = recency + inactivity_term(frequency) + inactivity_term(monetary)
    scored_df = profile_df.withColumn("segment_score", score)
    ranked_df = top_n_rows(
        scored_df, [desc("segment_score"), "segment"], num_segments, "place"
    )
    flag_cols = {
        "is_riskiest": col("place") == 1,
        "unreliable": least(frequency, monetary) <= -1,
    }
    return ranked_df.withColumns(flag_cols).drop("place")


def segment_migration(monthly_df: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Count customers per month and segment transition; ``from_segment`` is -1 for new customers."""
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("month_start")
    transitions_df = segmentation.assign(monthly_df).select(
        "month_start",
        lag("segment", default=-1).over(customer_window).alias("from_segment"),
        col("segment").alias("to_segment"),
    )
    return transitions_df.groupBy(*transitions_df.columns).agg(
        F.count("*").alias("customers")
    )


def _points(
    customers: DataFrame, features: Sequence[Feature], keep: Sequence[str] = ()
) -> DataFrame:
    table = ExactColumns(customers)
    return table.pick(
        keep,
        {
            name: feature.prepared(table[feature.name])
            for name, feature in zip(RFM_COLS, features)
        },
    )
