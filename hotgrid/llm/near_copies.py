"""Find near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Each text becomes a set of shingle hashes, with a bitmap signature and 32 keys of three min-hashes each. Two sets
   at the threshold share no key with a probability of about one in ten billion.
2. Texts that share a key are joined by signature trees. This groups texts into clusters that may
   hold too much, but miss nothing.
3. The sets of each cluster are brought together once and joined exactly by signature trees. A cluster
   with too many shingles for one task is cut into parts that are then compared with each other.

Equal sets count as one text throughout, so copies cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.columns import map_texts, others, row_hash
from hotgrid.llm.signature_tree import bitmap, fold, link_sets, size_runs, width_for
from hotgrid.llm.wordhash import Words, mix, ngram_hashes, slices
from hotgrid.operators.components import components
from hotgrid.session import cut_lineage

SHINGLE = 5
PERCENT = 80
KEYS, HASHES = 32, 3
#: Rows with one key above which its texts form a cluster without a look at their signatures.
LARGEST_KEY = 20_000
#: Shingles that one task holds at once.
PART_SHINGLES = 4_000_000
_ANCHORS = 16
_NO_ID = -(1 << 63)
_MULTIPLIERS = mix(np.arange(1, KEYS * HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than five words has one shingle of all."""
    for _, part in slices(texts):
        words = Words(part)
        shingles = ngram_hashes(words.hash, SHINGLE)
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            short = 0 < high - low < SHINGLE
            yield ngram_hashes(words.hash[low:high], int(high - low)) if short else np.unique(shingles[low : max(high - SHINGLE + 1, low)])


def set_id(members: np.ndarray) -> int | None:
    """A 64-bit name for a set, the same for equal sets; none for the empty one."""
    if not len(members):
        return None
    total = np.array([np.add.reduce(mix(members)), np.uint64(len(members)), np.bitwise_xor.reduce(members * members)], np.uint64)
    return int(ngram_hashes(total, 3).view(np.int64)[0])


def _sketch(texts: pa.Array) -> list[pa.Array]:
    sizes, names, keys, signatures = [], [], [], []
    order = np.arange(KEYS, dtype=np.uint64)
    for members in shingle_sets(texts):
        sizes.append(len(members))
        names.append(set_id(members))
        if len(members):
            lowest = np.array([(members * m).min() for m in _MULTIPLIERS]).reshape(KEYS, HASHES)
            keys.append(mix(lowest[:, 0] + mix(lowest[:, 1] + mix(lowest[:, 2] + order))).view(np.int64))
            signatures.append(bitmap(members, width_for(len(members))).tobytes())
        else:
            keys.append([])
            signatures.append(None)
    return [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with the same first column, from batches in order of it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if held and low < high and held[-1].column(0)[0].as_py() != blocks[low]:
                yield pa.Table.from_batches(held)
                held = []
            if low < high:
                held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def _stars(nodes: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Links from the texts of each group to its smallest one."""
    order = np.lexsort([nodes, groups])
    nodes, groups = nodes[order], groups[order]
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    lowest = np.repeat(nodes[first], np.diff(np.append(first, len(nodes))))
    linked = nodes != lowest
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(lowest[linked])], names=["a", "b"])


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that the signatures allow among the texts (key, node, size, signature) of each key."""
    for block in _by_block(batches):
        nodes, sizes = block["node"].to_numpy(), block["size"].to_numpy()
        order = np.argsort(sizes, kind="stable")
        nodes, sizes, raw = nodes[order], sizes[order], block["signature"].to_pylist()
        for low, high in size_runs(sizes, PERCENT):
            if high - low > 1:
                signatures = [np.frombuffer(raw[i], np.uint64) for i in order[low:high]]
                words = min(map(len, signatures))
                groups = link_sets(sizes[low:high], np.stack([fold(s, words) for s in signatures]), np.arange(high - low), percent=PERCENT)
                yield _stars(nodes[low:high], groups)


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets (block, node, known group, members) of each block that aren't in one group yet."""
    for block in _by_block(batches):
        nodes, first = np.unique(block["node"].to_numpy(), return_index=True)
        groups, raw = block["known"].to_numpy()[first], block["members"]
        sets = [np.frombuffer(raw[int(i)].as_buffer(), np.uint64) for i in first]
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        for low, high in size_runs(sizes[order], PERCENT):
            if high - low > 1:
                run = order[low:high]
                width = width_for(sizes[run[-1]])

                def similar(i: int, j: int, run=run) -> bool:
                    a, b = sets[run[i]], sets[run[j]]
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    return (100 + PERCENT) * shared >= PERCENT * (len(a) + len(b))

                yield _stars(nodes[run], link_sets(sizes[run], np.stack([bitmap(sets[i], width) for i in run]), groups[run], similar, PERCENT))


def _join_blocks(rows: DataFrame, block: str, join) -> DataFrame:
    return rows.repartition(block).sortWithinPartitions(block).mapInArrow(join, "a bigint, b bigint")


def _clusters(sketches: DataFrame) -> DataFrame:
    """Rows (node, root) for texts that may have near copies."""
    keyed = sketches.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("rows")).where("low < high")
    members = cut_lineage(keyed.join(shared.select("key", "low", "rows"), "key").distinct())
    signed = sketches.join(members.select("node").distinct(), "node", "left_semi").select("node", F.col("n_shingles").alias("size"), "signature").dropDuplicates(["node"])
    small = members.where(F.col("rows") <= LARGEST_KEY).select("key", "node").join(signed, "node").select("key", "node", "size", "signature")
    large = members.where(F.col("rows") > LARGEST_KEY).select(F.col("node").alias("a"), F.col("low").alias("b"))
    return components(_join_blocks(small, "key", _likely_links).union(large))


def _member_sets(docs: DataFrame, sketches: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rows (root, node, size, members) with the shingles of each text in a cluster, read anew from one document each."""
    # Documents are told apart by their whole rows, as many may have no id.
    firsts = sketches.join(clusters, "node").groupBy("root", "node").agg(F.min("row").alias("row"))
    texts = docs.select(row_hash(docs).alias("row"), "text").join(firsts, "row")

    def sets(texts: pa.Array) -> list[pa.Array]:
        found = list(shingle_sets(texts))
        return [pa.array(map(set_id, found), pa.int64()), pa.array(map(len, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]

    read = map_texts(texts, "own bigint, size bigint, members binary", sets, keep=["root", "node"])
    return read.where("own = node").drop("own")


def _links(sets: DataFrame) -> DataFrame:
    """All links needed to connect similar sets within their clusters."""
    totals = sets.groupBy("root").agg((F.floor(F.sum("size") / PART_SHINGLES) + 1).alias("parts"), F.count("*").alias("texts"))
    spread = F.pmod(F.xxhash64("node"), F.lit(1 << 40))
    parted = sets.join(totals, "root").withColumn("part", F.pmod(spread, F.col("parts")))
    # A few texts go to every part of a large cluster and so tie the groups of its parts together.
    anchor = (F.col("parts") > 1) & (spread < F.lit(_ANCHORS << 40) / F.col("texts"))
    everywhere = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    blocks = parted.withColumn("part", F.explode(F.when(anchor, everywhere).otherwise(F.array("part"))))
    blocks = blocks.select(F.xxhash64("root", "part").alias("block"), "node", F.col("node").alias("known"), "members")
    links = cut_lineage(_join_blocks(blocks, "block", _exact_links))
    large = parted.where("parts > 1")
    if totals.where("parts > 1").isEmpty():
        return links
    # In large clusters, whatever is not yet in the largest group is compared with every part.
    grouped = cut_lineage(large.join(components(links).withColumnRenamed("root", "known"), "node", "left").withColumn("known", F.coalesce("known", "node")))
    counts = grouped.groupBy("root", "known").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    largest = counts.groupBy("root").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    loose = counts.join(largest, "root").groupBy("root", "main").agg(
        (F.floor(F.sum(F.when(F.col("known") != F.col("main"), F.col("size")).otherwise(0)) / PART_SHINGLES) + 1).alias("rows"),
        F.max(F.col("known") != F.col("main")).alias("any"),
    )
    cross = grouped.join(loose.where("any"), "root").withColumn("row", F.pmod(spread, F.col("rows")))
    each_row = F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1)
    all_sets = cross.withColumn("row", F.explode(each_row)).select("root", "row", "part", "node", "known", "members")
    loose_sets = cross.where("known != main").withColumn("part", F.explode(everywhere)).select("root", "row", "part", "node", "known", "members")
    crossed = all_sets.union(loose_sets).select(F.xxhash64("root", "row", "part").alias("block"), "node", "known", "members")
    return links.union(cut_lineage(_join_blocks(crossed, "block", _exact_links)))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, row, n_shingles, component, component_id), one for each document.

    Documents are in one component if a chain of links leads from one to the other; component_id is the smallest
    doc_id in it. `row` is a hash of the document's whole row. A null or blank text has no shingles, no
    component and its own doc_id as component_id. Rows may repeat, and null ids are ignored where others exist.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"), row_hash(docs).alias("row"), "text")
    sketches = cut_lineage(map_texts(rows, "n_shingles bigint, node bigint, keys array<bigint>, signature binary", _sketch, keep=["id", "row"]))
    clusters = _clusters(sketches.where("node is not null"))
    groups = components(_links(cut_lineage(_member_sets(docs, sketches, clusters))))
    own = F.when(F.col("id") != _NO_ID, F.col("id"))
    placed = sketches.select(own.alias("doc_id"), "row", "n_shingles", "node").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("root", "node")).drop("root", "node")
    lowest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "component", "left").select("doc_id", "row", "n_shingles", "component", F.coalesce("lowest", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id, and every document without shingles."""
    grouped = cut_lineage(group_near_copies(docs))
    kept = grouped.where("component is not null and doc_id <=> component_id").groupBy("component").agg(F.min("row").alias("kept row")).select("kept row")
    names = [f"`{name}`" for name in others(docs, ["kept row"])]
    rows = docs.withColumn("kept row", row_hash(docs))
    one = rows.join(kept, "kept row", "left_semi").withColumn("kept row", F.row_number().over(Window.partitionBy("kept row").orderBy("kept row")))
    blank = rows.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return one.where("`kept row` = 1").select(*names).union(blank.select(*names))
