"""K-means clustering that guarantees no cluster is empty and each centre is the mean of its members."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = Sequence[float]


def cluster_points(
    points: DataFrame, column: str, num_clusters: int, slack: float, seed: int = 0
) -> tuple[DataFrame, list[Centre]]:
    """Cluster rows on an array of doubles into ``num_clusters`` clusters, capped at the number of distinct points.

    Return the rows with a 1-based ``cluster`` and the ``distance`` to its centre, along with the centres. No other
    centre is closer to a row by more than ``slack``. ``points`` is scanned repeatedly, so stage it first.
    """
    centres = [
        row[0]
        for row in points.select(column)
        .distinct()
        .orderBy(column)
        .take(num_clusters + 1)
    ]
    if not centres:
        return points.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)}), []
    if len(centres) > num_clusters:
        vectors = points.select(array_to_vector(F.col(column)).alias("features"))
        fitted = (
            KMeans(k=num_clusters, seed=seed, tol=slack / 4, maxIter=100)
            .fit(vectors)
            .clusterCenters()
        )
        centres = [*(centre.tolist() for centre in fitted), *centres][:num_clusters]

    # MLlib may stop before converging or leave a cluster empty. Iterate until both are fixed; one pass usually suffices.
    while True:
        distances = _distances_to_centres(column, centres)
        assigned = points.withColumn(
            "cluster", F.array_position(distances, F.array_min(distances)).cast("int")
        )
        mean = F.array(*(F.avg(F.col(column)[axis]) for axis in range(len(centres[0]))))
        means = [
            row[1] for row in sorted(assigned.groupBy("cluster").agg(mean).collect())
        ]
        if len(means) < len(centres):
            farthest = points.agg(
                F.max_by(column, F.array_min(_distances_to_centres(column, means)))
            ).first()[0]
            centres = [*means, *[farthest] * (len(centres) - len(means))]
        elif max(map(math.dist, centres, means)) > slack / 2:
            centres = means
        else:
            distance = F.element_at(
                _distances_to_centres(column, means), F.col("cluster")
            )
            return assigned.withColumn("distance", distance), means


def _distances_to_centres(column: str, centres: Sequence[Centre]) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with(column, centre, lambda x, y: (x - y) ** 2)
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.lit([list(centre) for centre in centres]), euclidean_distance)
