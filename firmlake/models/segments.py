"""Cluster companies into segments by capital, partner count and change frequency."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from firmlake.models.features import log_capital
from firmlake.operators.history_reads import get_current_state
from firmlake.schemas import KEY
from firmlake.storage.scratch import materialize_measured

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segment:
    """A segment's size and its centroid, expressed as z-scores of the log-scaled features."""

    number: int
    companies: int
    centre: dict[str, float]


def segment_companies(
    history: DataFrame, partners: DataFrame, num_segments: int = 8, seed: int = 1
) -> tuple[DataFrame, list[Segment]]:
    """Cluster active companies with k-means.

    Returns the companies with a ``segment`` column, and a summary of each segment.
    """
    partner_counts = partners.groupBy(KEY).agg(count("*").alias("qtde_socios"))
    features = {
        "capital_social": log_capital(col("capital_social")),
        "versions": log1p("versions"),
        "qtde_socios": log1p("qtde_socios"),
    }
    companies, metrics = materialize_measured(
        get_current_state(history)
        .join(partner_counts, KEY, "left")
        .fillna(0, ["qtde_socios"])
        .select(KEY, *features),
        **{f"mean_{name}": avg(value) for name, value in features.items()},
        **{f"spread_{name}": stddev_pop(value) for name, value in features.items()},
    )
    if not metrics["rows"]:
        return companies.withColumn("segment", lit(0)), []

    # A zero-variance feature always equals its mean, so it standardises to zero.
    standardised = [
        (value - metrics[f"mean_{name}"]) / (metrics[f"spread_{name}"] or 1)
        for name, value in features.items()
    ]
    points = companies.withColumn("features", array_to_vector(array(*standardised)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    )
    model = kmeans.fit(points)
    sizes = model.summary.clusterSizes
    segments = [
        Segment(cluster_id, sizes[cluster_id], dict(zip(features, centroid.tolist())))
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    for segment in segments:
        log.info("%s", segment)
    return model.transform(points).drop("features"), segments
