"""Load tables of coordinate texts all or nothing."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.text import coordinate, finite, strip_parentheses
from hotgrid.session import cut_lineage
from hotgrid.sources.sinks import output_root
from hotgrid.sources.tables import load_table

#: Each table's key, its coordinate text and the names of the coordinates.
TEXTS = {
    "areas": ("area_id", "rectangle", ("x1", "y1", "x2", "y2")),
    "points": ("point_id", "point", ("x", "y")),
    "trips": ("trip_id", "pickup_point", ("x", "y")),
    "zones": ("zone_id", "rectangle", ("x1", "y1", "x2", "y2")),
}


def _coordinates(text: str, names: tuple[str, ...]) -> list[Column]:
    plain = strip_parentheses(F.col(text)) if text == "pickup_point" else F.col(text)
    return [coordinate(plain, place).alias(name) for place, name in enumerate(names)]


def _check(table: DataFrame, source: str) -> DataFrame:
    """One row: whether every text of a table is usable, and the key of one that isn't."""
    key, text, names = TEXTS[source]
    decoded = table.select(F.col(key).alias("key"), *_coordinates(text, names))
    valid = F.coalesce(reduce(lambda a, b: a & b, (finite(F.col(name)) for name in names)), F.lit(False))
    judged = decoded.select("key", valid.alias("valid"))
    found = judged.agg(F.count("*").alias("n"), F.count_if(~F.col("valid")).alias("bad"), F.min(F.when(~F.col("valid"), F.col("key"))).alias("bad_key"))
    loaded = F.col("bad") == 0
    return found.select(
        F.lit(source).alias("source"),
        F.when(loaded, "loaded").otherwise("failed").alias("status"),
        F.when(loaded, F.col("n")).otherwise(0).cast("bigint").alias("rows"),
        "bad_key",
    )


def strict_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each table with its decoded coordinates if all its texts are usable, and nothing of it otherwise.

    Returns source, status (loaded or failed), rows and bad_key, the smallest key with an unusable text. Every
    table is checked before any row of it is written, and one table's failure leaves the others alone. Each run writes
    to a folder of its own unless ``out_dir`` names one, which must not hold these tables yet.
    """
    out_dir = out_dir or f"{output_root(spark)}/strict_load/{uuid4().hex}"
    tables = {source: load_table(spark, tables_dir, source) for source in TEXTS}
    # One row for each table.
    checked = cut_lineage(reduce(DataFrame.union, (_check(table, source) for source, table in tables.items())))
    for row in checked.where("status = 'loaded'").collect():
        _, text, names = TEXTS[row["source"]]
        tables[row["source"]].select("*", *_coordinates(text, names)).write.parquet(f"{out_dir}/{row['source']}")
    return checked
