"""Helpers that add computed columns to a table of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """A column by its exact name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(docs: DataFrame, taken: Iterable[str]) -> list[str]:
    """The columns whose names differ from `taken`, letter case aside."""
    taken = {name.lower() for name in taken}
    return [name for name in docs.columns if name.lower() not in taken]


def with_results(docs: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Add columns; a column that already has such a name is replaced."""
    return docs.select(*map(column, others(docs, results)), *(value.alias(name) for name, value in results.items()))


def map_texts(
    docs: DataFrame, schema: str, compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """Add the columns of `schema`, which `compute` derives from each Arrow batch of texts.

    `keep` names the columns to carry along (all by default); one named like a result is replaced.
    """
    added = StructType.fromDDL(schema)
    kept = [name for name in others(docs, added.names) if keep is None or name in keep]
    types = [pa.int64() if t == "bigint" else None for t in (f.dataType.simpleString() for f in added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [pa.array(r, t) for r, t in zip(compute(batch.column(len(kept))), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *results], names=[*kept, *added.names])

    source = docs.select(*map(column, kept), column(text).cast("string").alias("text to map"))
    return source.mapInArrow(run, StructType([*(docs.schema[name] for name in kept), *added]))


def row_hash(docs: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of the whole row, so that only equal rows tie."""
    plain = [column(f.name) if "map<" not in (t := f.dataType.simpleString()) and t != "variant" else F.to_json(column(f.name)) for f in docs.schema]
    return F.xxhash64(F.lit(seed), *plain)


def label(source: Column) -> Column:
    """A never-null text that tells sources apart, null from every string."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def rank_rows(rows: DataFrame, group: list[str], bucket: list[str], order: list[str], name: str, counted: str = "1") -> DataFrame:
    """Number the rows of each group from 0 by (bucket, order), and add the group's row count as `<name>_of`.

    Rows where the SQL expression `counted` is 0 instead of 1 take no number: they share that of the row before them.

    Only buckets are ever sorted together: their counts are summed up before them, so a group that
    holds a large share of all rows is still ranked by many tasks. None of the columns may be null.
    """
    keys = [*group, *bucket]
    whole = Window.partitionBy(*group)
    counts = (
        rows.groupBy(*keys)
        .agg(F.sum(F.expr(counted)).alias("n"))
        .withColumn("before", F.sum("n").over(whole.orderBy(*bucket).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
        .withColumn(f"{name}_of", F.sum("n").over(whole))
        .drop("n")
    )
    within = Window.partitionBy(*keys).orderBy(*order)
    return rows.join(counts, keys).withColumn(name, F.col("before") + F.sum(F.expr(counted)).over(within.rowsBetween(Window.unboundedPreceding, 0)) - 1).drop("before")
