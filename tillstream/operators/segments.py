"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillstream.functions.clock import DAY, micros
from tillstream.functions.text import is_non_empty
from tillstream.operators.ranking import with_row_number
from tillstream.storage.workspace import Workspace
from tillstream.streaming.sinks import cached

FEATURE_COLUMNS = ["frequency", "spend", "recency"]

# Squared distances below this are floating-point noise from averaging identical points.
_VARIANCE_EPSILON = 1e-24


def compute_rfm_features(invoices: DataFrame) -> DataFrame:
    """Compute each card's log invoice count, log spend and days since it was last seen."""
    arrival_micros = unix_micros("arrived_at")
    card_stats = (
        invoices.filter(is_non_empty("customer_card_no"))
        .groupBy("customer_card_no")
        .agg(
            ln(count("*")).alias("frequency"),
            log1p(F.sum(greatest("total_amount", lit(0.0)))).alias("spend"),
            F.max(arrival_micros).alias("last_seen"),
        )
    )
    recency_micros = invoices.agg(F.max(arrival_micros)).scalar() - col("last_seen")
    return card_stats.withColumn("recency", recency_micros / micros(DAY)).drop(
        "last_seen"
    )


@dataclass(frozen=True)
class SegmentModel:
    """Feature standardization parameters and each segment's centroid in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` to the output of ``compute_rfm_features``."""
        return features.withColumn("segment", self._nearest())

    def _scaled(self) -> list[str]:
        feature_stats = zip(FEATURE_COLUMNS, self.means, self.deviations)
        return [
            f"({name} - {mean}D) / {stddev}D" for name, mean, stddev in feature_stats
        ]

    def _point(self) -> list[Column]:
        return [*map(expr, self._scaled())]

    def _distances(self) -> Column:
        def squared_distance(centroid: list[float]) -> Column:
            diffs = [f"({x} - {c}D)" for x, c in zip(self._scaled(), centroid)]
            return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

        return array(*map(squared_distance, self.centres))

    def _nearest(self) -> Column:
        distances = self._distances()
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_segments(
    features: DataFrame, workspace: Workspace, k: int = 5, tolerance: float = 0.02
) -> SegmentModel:
    """Run Lloyd's algorithm until at most a ``tolerance`` fraction of cards would be reassigned.

    Centroids are initialized from equal-sized spend buckets rather than random cards, so the result
    is independent of partitioning and its within-cluster variance never exceeds that of the
    buckets. Each iteration is a single aggregation that returns one row per segment.
    """
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURE_COLUMNS
    ]
    num_cards, means, stddevs = features.agg(
        count("*"),
        array(*[zeroifnull(avg(name)) for name in FEATURE_COLUMNS]),
        array(*[stddev.otherwise(1.0) for stddev in stddev_exprs]),
    ).first()
    model = SegmentModel(means, stddevs, [[0.0] * len(FEATURE_COLUMNS)] * k)
    if not num_cards:
        return model

    centroid = array(*map(avg, model._point())).alias("centre")
    spend_bucket = floor(col("row_no") * k / num_cards).alias("segment")
    by_spend = with_row_number(features, ["spend", "customer_card_no"], workspace)
    clusters, prev_segment = by_spend.groupBy(spend_bucket).agg(
        centroid
    ).collect(), lit(-1)
    centroids = {cluster.segment: cluster.centre for cluster in clusters}
    with cached(features.select(*FEATURE_COLUMNS)) as points:
        while True:
            model = replace(
                model,
                centres=[centroids.get(i, c) for i, c in enumerate(model.centres)],
            )
            nearest = model._nearest()
            reassigned_count = count_if(col("segment") != col("before")).alias("moved")
            assigned = points.withColumns({"segment": nearest, "before": prev_segment})
            clusters = (
                assigned.groupBy("segment").agg(centroid, reassigned_count).collect()
            )
            centroids = {cluster.segment: cluster.centre for cluster in clusters}
            if sum(cluster.moved for cluster in clusters) <= tolerance * num_cards:
                return prev_model
            prev_model, prev_segment = model, nearest
            if len(centroids) < k and (outlier := _find_farthest_point(points, model)):
                centroids[min(set(range(k)) - centroids.keys())] = outlier
                prev_segment = lit(-1)


def _find_farthest_point(points: DataFrame, model: SegmentModel) -> list[float] | None:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster."""
    distance = array_min(model._distances())
    farthest = F.max(struct(distance, array(*model._point()).alias("point")))
    return points.filter(distance > _VARIANCE_EPSILON).agg(farthest["point"]).first()[0]
