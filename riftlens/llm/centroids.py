"""Clusters of vectors around integer centroids, computed by Spark's own array functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.llm.common import stored
from riftlens.sources.tables import read_table

#: Largest size of a scaled component; squared distances between such vectors fit a long.
LARGEST = 1 << 27


def scaled(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``: each component as the integer floor(scale * x), for vectors fit to take part."""
    value = F.col("vector")
    fit = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(value, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("long"))
    return vectors.where((F.size(value) == components) & fit).select("vec_id", whole.alias("point"))


def nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid nearest to ``point``; ties go to the smaller number."""
    table = F.expr(f"array({', '.join('array(' + ', '.join(f'{x}L' for x in c) + ')' for c in centroids)})")

    def distance(centroid: Column) -> Column:
        apart = F.zip_with("point", centroid, lambda x, y: x - y)
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)

    return F.array_min(F.transform(table, lambda c, i: F.struct(distance(c).alias("distance"), i.cast("int").alias("cluster"))))


def centroid_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Group vectors by ``rounds`` steps of exact integer k-means.

    ``vectors`` has ``vec_id`` and ``vector``. Vectors that are null, of
    another length, or hold a null or non-finite component take no part. Scaled components beyond
    2^27 count as 2^27. The first centroids are the vectors whose hashed ids
    come first (all vectors, if there are fewer), so the same table gives the same clusters. Rows with a
    null or repeated vec_id are clustered singly; null ones don't start a cluster. Only the
    centroids reach the driver: a vector is never moved after it has been stored.

    Columns: vec_id, cluster, distance (squared), cluster_inertia, inertia (its sums; null
    beyond a long), centroid_sha256. An empty table gives an empty one.
    """
    points = stored(scaled(vectors, components, scale), "centroid-points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select(draw.alias("draw"), "point").where("draw is not null").orderBy("draw", "point").limit(clusters)
    centroids = [r.point for r in first.collect()] or [[0] * components]
    totals = [F.sum(F.col("point")[i]).alias(f"_{i}") for i in range(components)]
    for _ in range(rounds):
        placed = points.select(nearest(centroids)["cluster"].alias("cluster"), "point")
        for cluster, n, *sums in placed.groupBy("cluster").agg(F.count("*"), *totals).collect():
            centroids[cluster] = [total // n for total in sums]
    best = nearest(centroids)
    placed = stored(points.select("vec_id", best.alias("best")).select("vec_id", "best.cluster", "best.distance"), "centroid-clusters")
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in inertia) if all(r.cluster_inertia is not None for r in inertia) else None
    ends = [(r.cluster, r.cluster_inertia, total if total is None or total < 1 << 63 else None,
             hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()) for r in inertia]
    ends = vectors.sparkSession.createDataFrame(ends, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored embeddings in 40 clusters; see ``centroid_clusters``."""
    return centroid_clusters(read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
