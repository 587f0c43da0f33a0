"""Cut a corpus into shards that all have the same mixture of sources and hold equal texts together.

The texts of each source are shuffled by a seeded hash and ranked. Sorted by rank over source size, the sources
interleave in proportion, so equal cuts of that order hold equal shares of every source. All rows with one text stand
together there, counted for the source that one of them has, so only a cut itself can part them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import label, rank_rows, row_hash
from hotgrid.session import cut_lineage

SHARDS = 24
_BITS = 12
#: A text with many copies is sorted in 256 pieces.
_PIECES = 8
#: Rows of about 60 bytes that are broadcast, at most.
_SENT = 1 << 19


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 29, same: Column | None = None) -> DataFrame:
    """Add shard (from 0) and slot, the row's place in its shard from 0, without gaps.

    Shards differ by at most one row. Rows that are equal in `same` (by default the text, null counting as empty) share a
    shard, unless it is full; those with more copies than a quarter of a shard (and more than three) are dealt over several. A null source is
    a source of its own, and repeated rows get places of their own. An input column named shard or slot is replaced.
    """
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    same = F.coalesce(F.col("text"), F.lit("")) if same is None else same
    rows = docs.withColumn("shard key", label(F.col("source"))).withColumn("shard tie", row_hash(docs, seed)).withColumn("shard text", F.xxhash64(F.lit(seed), same))
    many = max(docs.count() // (4 * shards), 3)
    first = F.min(F.struct("shard tie", "shard key"))
    texts = rows.groupBy("shard text").agg(F.count("*").alias("shard copies"), first.alias("shard first")).where("`shard copies` > 1")
    texts = cut_lineage(texts)
    # Documents are moved to the table of repeated texts only if that is too large to go to them.
    rows = rows.join(F.broadcast(texts) if texts.count() <= _SENT else texts, "shard text", "left")
    # The first row of a text takes a place in its source, and the others follow it there.
    together = F.coalesce(F.col("shard copies") <= many, F.lit(False))
    rows = rows.withColumns({
        "shard home": F.when(together, F.col("shard first.shard key")).otherwise(F.col("shard key")),
        "shard counts": F.when(together & (F.col("shard tie") != F.col("shard first.shard tie")), 0).otherwise(1),
        "shard part": F.shiftright("shard text", 64 - _BITS),
        "shard spread": F.when(F.col("shard copies") > many, F.shiftright("shard tie", 64 - _PIECES)).otherwise(-(1 << _PIECES)),
    })
    rows = rows.withColumn("shard large", F.when(F.col("shard copies") > many, F.col("shard text")).otherwise(0))
    ranked = rank_rows(rows, ["shard home"], ["shard part", "shard large", "shard spread"], ["shard text", "shard tie"], "shard rank", "`shard counts`")
    ranked = ranked.withColumn("shard depth", (F.col("shard rank") + 0.5) / F.col("shard rank_of"))
    ranked = ranked.withColumn("shard part", F.floor(F.col("shard depth") * F.lit(1 << _BITS)))
    placed = rank_rows(ranked, [], ["shard part"], ["shard depth", "shard home", "shard text", "shard tie"], "shard place")
    placed = placed.withColumn("shard number", F.expr(f"`shard place` * {shards} div `shard place_of`"))
    start = F.expr(f"(`shard number` * `shard place_of` + {shards - 1}) div {shards}")
    return placed.select(
        *(F.col(f"`{name}`") for name in kept), F.col("shard number").cast("int").alias("shard"), (F.col("shard place") - start).alias("slot")
    )
