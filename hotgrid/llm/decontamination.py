"""Find and remove passages of evaluation benchmarks in training documents.

Every benchmark item is cut into windows of 13 words. The hashes of all windows are broadcast, each
document's own windows are looked up among them, and every hit is confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import map_texts, with_results
from hotgrid.llm.wordhash import NOT_ALPHANUMERIC, Words, ngram_hashes, slices
from hotgrid.session import cut_lineage

WINDOW = 13
#: Benchmark text that one broadcast holds; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20
HITS = "n_words bigint, hit_words array<int>, hit_items array<string>"


class Windows:
    """All windows of some benchmark items, by length: sorted hashes, the items they occur in and where their words stand."""

    def __init__(self, items: list[tuple[str, str]], length: int = WINDOW):
        words = Words(pa.array([text for _, text in items], pa.large_string()), NOT_ALPHANUMERIC)
        self.names, self.words, self.by_length = [name for name, _ in items], words.hash, {}
        sizes = np.minimum(np.diff(words.first), length)
        for size in np.unique(sizes[sizes > 0]).tolist():
            hashes, owner = words.ngrams(size)
            places = np.flatnonzero((owner >= 0) & (sizes[owner] == size))
            places = places[np.argsort(hashes[places], kind="stable")]
            filled = np.zeros(1 << 22, bool)
            filled[hashes[places] >> np.uint64(42)] = True
            self.by_length[size] = hashes[places], owner[places], places, filled

    def hits(self, words: Words) -> tuple[np.ndarray, set[tuple[int, int]]]:
        """Which words lie in an occurring window, and the pairs (text, item) with one."""
        edges, pairs = np.zeros(len(words.hash) + 1, np.int64), set()
        for size, (hashes, items, places, filled) in self.by_length.items():
            windows, owner = words.ngrams(size)
            at = np.flatnonzero(filled[windows >> np.uint64(42)] & (owner >= 0))
            low, high = (np.searchsorted(hashes, windows[at], side) for side in ("left", "right"))
            at, low, high = at[low < high], low[low < high], high[low < high]
            inside = np.arange(size)
            same = (self.words[places[low][:, None] + inside] == words.hash[at[:, None] + inside]).all(axis=1)
            at, low, high = at[same], low[same], high[same]
            edges[at] += 1
            edges[at + size] -= 1
            # A text that repeats a window names the window's items once.
            found = np.unique(np.stack([owner[at], low, high]), axis=1)
            for text, first, last in found.T.tolist():
                pairs.update((text, item) for item in items[first:last].tolist())
        return np.cumsum(edges[:-1]) > 0, pairs


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add each document's number of words, the positions of its hit words and the items that hit it.

    `benchmark` has item_id and text. Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to ASCII case. An item of fewer than 13 words is one window; one without words never hits, and a
    null item_id is named "null". Null and empty texts have no words. Repeated rows are judged alike, and an
    input column named like a result is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = docs
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = spark.sparkContext.broadcast(Windows([tuple(row) for row in part.distinct().collect()]))

        def compute(texts: pa.Array, windows=windows) -> list[pa.Array]:
            counts, positions, names = [], [], []
            for _, part in slices(texts):
                words = Words(part, NOT_ALPHANUMERIC)
                hit, pairs = windows.value.hits(words)
                by_text: dict[int, set[str]] = {}
                for text, item in pairs:
                    by_text.setdefault(text, set()).add(windows.value.names[item])
                counts.extend(np.diff(words.first))
                positions.extend(
                    np.flatnonzero(hit[low:high]).astype(np.int32) if i in by_text else []
                    for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True))
                )
                names.extend(sorted(by_text.get(i, ())) for i in range(len(part)))
            return [pa.array(counts, pa.int64()), pa.array(positions, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))]

        if not block:
            found = map_texts(docs, HITS, compute, keep if blocks == 1 else None)
            continue
        earlier = cut_lineage(found.withColumnsRenamed({"hit_words": "earlier words", "hit_items": "earlier items"}))
        found = map_texts(earlier, HITS, compute)
        merged = {f"hit_{x}": F.array_sort(F.array_union(f"hit_{x}", F.col(f"earlier {x}"))) for x in ("words", "items")}
        found = with_results(found, merged).drop("earlier words", "earlier items")
    return found if keep is None else found.select(*keep, "n_words", "hit_words", "hit_items")


def is_contaminated(one_in: int = 20) -> Column:
    """Whether benchmark windows cover at least one in so many of a document's words."""
    return (F.size("hit_words") > 0) & (F.size("hit_words") * F.lit(one_in) >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the documents of which benchmark windows cover a twentieth or more; the others stay as they are."""
    kept = [name for name in docs.columns if name not in ("n_words", "hit_words", "hit_items")]
    clash = {name: f"input {name}" for name in docs.columns if name not in kept}
    found = find_passages(docs.withColumnsRenamed(clash), benchmark)
    clean = found.where(~is_contaminated()).drop("n_words", "hit_words", "hit_items")
    return clean.withColumnsRenamed({new: old for old, new in clash.items()}).select(*docs.columns)


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut the hit words out of every text and keep the rest; texts without hits stay as they are."""
    found = find_passages(docs, benchmark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hits = batch.column("text").to_pylist(), batch.column("hit_words").to_pylist()
            for row, positions in enumerate(hits):
                if positions:
                    words, data = Words(pa.array([texts[row]], pa.large_string()), NOT_ALPHANUMERIC), texts[row].encode()
                    ends = [0, *(int(words.end[i]) for i in positions)]
                    starts = [*(int(words.start[i]) for i in positions), len(data)]
                    texts[row] = b"".join(
                        data[a:b] for a, b, gap in zip(ends, starts, [2, *np.diff(positions), 2], strict=True) if gap > 1
                    ).decode()
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return found.mapInArrow(cut, found.schema).drop("n_words", "hit_words", "hit_items")
