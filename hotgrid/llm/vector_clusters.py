"""Group vectors around centroids with exact integer arithmetic.

Components are scaled to integers, so that distances, sums and centroids don't depend on the order of rows and a rerun
gives the same clusters. Everything runs as Spark expressions: centroids are literals in the plan, `zip_with` and
`aggregate` sum squared differences, and the smallest (distance, cluster) wins. Each round moves one row of sums for
each cluster and task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import column, with_results
from hotgrid.session import cut_lineage

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 8, 10, 64, 1024, 3
#: Scaled components are held within this, so that squared distances fit a bigint.
LARGEST = 1 << 27


@dataclass
class Clustering:
    """Vectors with cluster, distance and their scaled form, and the centroids as lists of integers."""

    vectors: DataFrame
    centroids: list[list[int]]


def _literal(rows: list[list[int]]) -> Column:
    """Centroids as one literal array of arrays."""
    return F.expr(f"array({', '.join('array(' + ', '.join(f'{x}L' for x in row) + ')' for row in rows)})")


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct (distance, cluster) of the nearest centroid; of equally near ones the smaller number."""

    def measured(centroid: Column, number: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x).alias("distance"), number.alias("cluster"))

    return F.array_min(F.transform(_literal(centroids), measured))


def scaled(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, or null for a vector of another length or with a null or non-finite component."""
    values = vector.cast("array<double>")
    usable = (F.size(values) == dimensions) & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    bounded = F.transform(values, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.when(usable, bounded)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> Clustering:
    """Assign every usable vector to one of `clusters` centroids after up to `rounds` updates.

    Centroids start as the vectors with the smallest SHA-256 of `seed:id`, and become the floored mean of their
    vectors; one without vectors stays. Vectors that are null, of another length, or hold null or non-finite
    components are left out. Repeated rows weigh as often as they occur; of equal ids the smaller vector starts first.
    With fewer vectors than clusters there are fewer centroids, and none for an empty table. Input columns named
    cluster, distance or scaled are replaced.
    """
    integers = with_results(vectors, {"scaled": scaled(column(vector_column), dimensions)}).where("scaled is not null")
    integers = cut_lineage(integers)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column(id_column).cast("string"), F.lit(""))), 256)
    centroids = [list(row[0]) for row in integers.orderBy(drawn, "scaled").limit(clusters).select("scaled").collect()]
    if not centroids:
        return Clustering(with_results(integers, {"cluster": F.lit(0), "distance": F.lit(0).cast("bigint")}), [])
    sums = [F.sum(F.get("scaled", i)).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds):
        placed = integers.select("scaled", nearest(F.col("scaled"), centroids)["cluster"].alias("cluster"))
        moved = list(centroids)
        for row in placed.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
            moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
        if moved == centroids:
            break
        centroids = moved
    best = integers.withColumn("nearest centroid", nearest(F.col("scaled"), centroids))
    result = {name: F.col(f"`nearest centroid`.{name}") for name in ("cluster", "distance")}
    return Clustering(with_results(best, result).drop("nearest centroid"), centroids)
