"""Find the nearest vectors of many queries, exactly, by a join of matrix blocks.

Queries and candidates are packed into blocks. Every group of queries meets every strip of candidates in one task,
which reads the strip block by block. Vectors are rounded to 8-bit integers, whose products over a tile of queries
and candidates are exact in single precision, and the rounding errors of both sides bound how far a product can be off.
Only pairs that can still be among the best are multiplied in full, and each query keeps its best in a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.columns import column

#: Queries that a task holds at once, and candidates that it meets, on average.
GROUP_QUERIES, STRIP_CANDIDATES = 1 << 14, 1 << 20
#: Components of a packed block, of one tile of products, and of an exact comparison, at most (longer vectors stand alone).
BLOCK, TILE, EXACT = 1 << 18, 1 << 22, 1 << 21
#: Products of so many 8-bit components still add up exactly in single precision.
EXACT_SUM = 1024
#: Products of components below this stay finite.
LARGEST = 1e150
_BLOCKS = "size int, query boolean, seed bigint, ids binary, vectors binary"


@dataclass
class Block:
    """Vectors with ids, their 8-bit form, and what bounds the error of its products."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.scale = np.maximum(np.abs(self.vectors).max(axis=1) / 127, np.finfo(float).tiny)
        self.small = np.rint(self.vectors / self.scale[:, None]).astype(np.int8).astype(np.float32)
        rounded = self.small * self.scale[:, None]
        self.length = np.sqrt(np.square(self.vectors).sum(axis=1))
        self.rounded_length = np.sqrt(np.square(rounded).sum(axis=1))
        # A little more, for the rounding of the bound itself.
        self.error = np.sqrt(np.square(self.vectors - rounded).sum(axis=1)) + 1e-12 * self.length


def products(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of all pairs of the rounded vectors, and how far each can be from that of the vectors."""
    size = queries.small.shape[1]
    parts = (queries.small[:, i : i + EXACT_SUM] @ candidates.small[:, i : i + EXACT_SUM].T for i in range(0, size, EXACT_SUM))
    tile = sum(part.astype(np.float64) for part in parts)
    tile *= queries.scale[:, None]
    tile *= candidates.scale
    bounds = np.column_stack([queries.length, queries.error]) @ np.stack([candidates.error, candidates.rounded_length])
    return tile, bounds


class Best:
    """The nearest candidates so far of each query of a group; equal products prefer the smaller id."""

    def __init__(self, queries: Block, neighbours: int):
        self.queries, self.neighbours = queries, neighbours
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.least = np.full(len(queries.ids), -np.inf)

    def meet(self, candidates: Block) -> None:
        tile, bounds = products(self.queries, candidates)
        order = np.argsort(candidates.ids, kind="stable")
        place = np.minimum(np.searchsorted(candidates.ids, self.queries.ids, sorter=order), len(order) - 1)
        own = np.flatnonzero(candidates.ids[order[place]] == self.queries.ids)
        tile[own, order[place[own]]] = -np.inf
        least = self.least
        if np.isneginf(least).any() and len(candidates.ids) > self.neighbours:
            sure = np.partition(tile - bounds, -self.neighbours, axis=1)[:, -self.neighbours]
            least = np.maximum(least, sure)
        tile += bounds
        rows, columns = np.nonzero((tile >= least[:, None]) & (tile > -np.inf))
        step = max(EXACT // self.queries.vectors.shape[1], 1)
        for i in range(0, len(rows), step):
            pair = rows[i : i + step], columns[i : i + step]
            scores = (self.queries.vectors[pair[0]] * candidates.vectors[pair[1]]).sum(axis=1)
            for row, score, name in zip(pair[0].tolist(), scores.tolist(), candidates.ids[pair[1]].tolist()):
                heap = self.heaps[row]
                if len(heap) < self.neighbours:
                    heapq.heappush(heap, (score, -name))
                elif (score, -name) > heap[0]:
                    heapq.heapreplace(heap, (score, -name))
        for row in np.unique(rows):
            if len(self.heaps[row]) == self.neighbours:
                self.least[row] = self.heaps[row][0][0]

    def found(self) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(self.heaps), 1024):
            rows = [(query, -name, score) for query, heap in zip(self.queries.ids[i : i + 1024].tolist(), self.heaps[i : i + 1024]) for score, name in heap]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def _pack(components: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the candidates of every batch, and of the queries among them; vectors of one length share a block."""
    for batch in batches:
        ids, query = batch["id"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False)
        vectors = batch["vector"]
        sizes = vectors.value_lengths().to_numpy()
        values, first = vectors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
        for size in np.unique(sizes):
            of_size = np.flatnonzero(sizes == size)
            step = max(components // int(size), 1)
            for i in range(0, len(of_size), step):
                rows = of_size[i : i + step]
                for asked in (False, True):
                    some = rows[query[rows]] if asked else rows
                    if len(some):
                        block = values[first[some][:, None] + np.arange(size)]
                        data = [size], [asked], [int(ids[some[0]])], [ids[some].tobytes()], [block.tobytes()]
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(data, (pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()))], ["size", "query", "seed", "ids", "vectors"])


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The `neighbours` vectors with the largest inner products to every query: query_id, rank (from 1), vec_id, score.

    Products are compared in double precision; equal ones are ranked by id. A query never finds its own id, and only vectors
    of its own length. Vectors that are null, empty, zero or hold null or non-finite components (or any beyond 1e150) take no part, nor do
    rows without an id. Rows that share an id count as one, with the smallest of their vectors. Other columns are ignored, whatever
    their names; an empty table gives no rows, and with fewer candidates a query gets them all.
    """
    wide = "double" in vectors.schema[vector_column].dataType.simpleString()
    kind, dtype = ("array<double>", np.float64) if wide else ("array<float>", np.float32)
    vector = column(vector_column).cast(kind)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))) & F.exists(vector, lambda x: x != 0)
    asked = F.coalesce(is_query, F.lit(False))
    rows = vectors.select(column(id_column).cast("bigint").alias("id"), asked.alias("query"), vector.alias("vector"), usable.alias("usable"))
    rows = rows.where("usable and id is not null").groupBy("id").agg(F.max("query").alias("query"), F.min("vector").alias("vector"))
    amount = vectors.agg(F.count("*"), F.count_if(asked)).first()
    groups = -(-amount[1] // GROUP_QUERIES) or 1
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    # At least a strip for each core, unless its candidates would fit one block.
    strips = max(-(-amount[0] // STRIP_CANDIDATES), min(-(-cores // groups), amount[0] // 1024), 1)

    blocks = rows.mapInArrow(partial(_pack, BLOCK), _BLOCKS)
    every = {True: F.sequence(F.lit(0), F.lit(strips - 1)), False: F.sequence(F.lit(0), F.lit(groups - 1))}
    spread = blocks.withColumn("other", F.explode(F.when(F.col("query"), every[True]).otherwise(every[False])))
    own = F.pmod(F.xxhash64("seed", "query"), F.when(F.col("query"), groups).otherwise(strips)).cast("int")
    placed = spread.withColumn("strip", F.when(F.col("query"), F.col("other")).otherwise(own)).withColumn("group", F.when(F.col("query"), own).otherwise(F.col("other")))
    tasks = placed.repartition(groups * strips, "size", "group", "strip").sortWithinPartitions("size", "group", "strip", F.desc("query"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, best = None, [], None
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            values = np.frombuffer(row["vectors"], dtype).reshape(len(ids), row["size"]).astype(np.float64)
            task = row["size"], row["group"], row["strip"]
            if task != key:
                yield from best.found() if best else ()
                key, waiting, best = task, [], None
            if row["query"]:
                waiting.append((ids, values))
                continue
            if waiting:
                best = Best(Block(*map(np.concatenate, zip(*waiting))), neighbours)
                waiting = []
            if best is None:
                continue
            step = max(TILE // len(best.heaps), 1)
            for i in range(0, len(ids), step):
                best.meet(Block(ids[i : i + step], values[i : i + step]))
        yield from best.found() if best else ()

    found = tasks.select("size", "group", "strip", "query", "ids", "vectors").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
