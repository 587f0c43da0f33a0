"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents stand in order of size, each adds its expected number
of copies (target over source size) to a running sum that starts at one random offset, and a document is
emitted once for every whole number that the sum passes on it. As neighbours have like sizes, the words taken stay
within about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.columns import WORD, label, rank_rows, row_hash, with_results

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
RESULTS = ("size", "source_size", "target", "copies")
_SLOTS = 64


def word_count(text: Column) -> Column:
    """Words of a text, 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words to take from each source, given rows (source, size).

    Sources in order of name (null last) take the weights in turn and divide `share` times all words by them.
    No target goes above `most` times its source's words; what is above is divided anew among the others.
    Sources reach their caps in order of cap over weight, so running sums tell at which level the rest stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    turns = F.array(*map(F.lit, map(float, weights)))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(turns, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("place", F.row_number().over(by_level))
    )
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    open_words = F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(below), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    reached = sources.withColumn("reached", open_words / open_weight).withColumn("fits", F.when(F.col("reached") <= F.col("level"), F.col("place")))
    common = F.coalesce(F.min_by("reached", "fits").over(everywhere), F.max("level").over(everywhere))
    return reached.withColumn("target", F.least("cap", common * F.col("weight"))).select("source", "source_size", "target")


def plan_mixture(
    docs: DataFrame, size: Column | None = None, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 17
) -> DataFrame:
    """Add size, source_size, target and copies: how often the mixture takes each document, often 0 or more than 1.

    Null texts have size 0, a null source is a source of its own, and a source without words is not taken.
    The plan depends on the rows and the seed alone; equal rows may get different copies, but together
    always as many. An input column named like a result is replaced.
    """
    size = word_count(F.col("text")) if size is None else size
    rows = with_results(docs, {"size": size})
    rows = rows.withColumn("mix key", label(F.col("source"))).withColumn("mix tie", row_hash(docs, seed))
    # Sizes within about one percent count as equal, which bounds the number of buckets.
    rows = rows.withColumn("mix class", F.round(F.log1p("size") * 64).cast("int")).withColumn("mix slot", F.pmod("mix tie", F.lit(_SLOTS)))
    targets = source_targets(rows.select("source", "size"), weights, share, most).withColumn("mix key", label(F.col("source"))).drop("source")
    ranked = rank_rows(rows, ["mix key"], ["mix class", "mix slot"], ["size", "mix tie"], "mix rank").join(targets, "mix key")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), "mix key"), F.lit(1 << 30)) + 0.5) / F.lit(1 << 30)
    passed = F.floor((F.col("mix rank") + 1) * rate + offset) - F.floor(F.col("mix rank") * rate + offset)
    return ranked.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in RESULTS), "size", "source_size", "target", passed.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as often as the plan takes it, with the columns of `docs`."""
    clash = {name: f"input {name}" for name in docs.columns if name.lower() in RESULTS}
    planned = plan_mixture(docs.withColumnsRenamed(clash), **options)
    taken = planned.where("copies > 0").withColumn("mix copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return taken.drop(*RESULTS).withColumnsRenamed({new: old for old, new in clash.items()}).select(*docs.columns)
