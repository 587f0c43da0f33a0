"""Tell what each document filter adds to the others, in every order that they can be applied in.

One pass over the bytes of a text drives a finite-state transducer: a table gives the class of every byte, and the
classes of a byte and of the one before it tell where words start and end. Capitals, symbols and code points
are counted on the way, and word spans go into a hash table that compares the bytes of words with equal hashes.

A document then is no more than the set of filters that it fails. Those sets are counted, and all orders are worked
out from the counts, so their number doesn't multiply the work on texts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import map_texts
from hotgrid.llm.wordhash import SPACES, mix, slices

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
#: What a byte can be, as bits of the transducer's table.
IN_WORD, CAPITAL, SYMBOL, STARTS_CODE_POINT = 1, 2, 4, 8


def _byte_classes() -> np.ndarray:
    table = np.full(256, IN_WORD | STARTS_CODE_POINT, np.uint8)
    table[list(SPACES)] &= ~np.uint8(IN_WORD)
    table[0x80:0xC0] &= ~np.uint8(STARTS_CODE_POINT)
    table[0x41:0x5B] |= CAPITAL
    table[list(SYMBOLS)] |= SYMBOL
    return table


CLASSES = _byte_classes()


def distinct_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True for the first of equal byte spans of one owner; spans with equal hashes are compared byte by byte.

    Spans are read in runs of eight bytes, so most words are hashed and compared by one number.
    """
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))

    def run(spans: np.ndarray, at: int) -> np.ndarray:
        left = np.minimum(end[spans] - start[spans] - at, 8)
        return eights[start[spans] + at] & (np.uint64(2**64 - 1) >> (64 - 8 * left).astype(np.uint64))

    hashes = mix((end - start).astype(np.uint64) + (owner.astype(np.uint64) << np.uint64(32)))
    at, rest = 0, np.arange(len(start))
    while len(rest):
        hashes[rest] = mix(hashes[rest] ^ run(rest, at))
        at += 8
        rest = rest[end[rest] - start[rest] > at]
    order = np.argsort(hashes, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    same = (owner[order] == owner[first]) & (end[order] - start[order] == end[first] - start[first])
    at, rest = 0, np.flatnonzero(same & ~fresh)
    while len(rest):
        equal = run(order[rest], at) == run(first[rest], at)
        same[rest[~equal]] = False
        at += 8
        rest = rest[equal & (end[order[rest]] - start[order[rest]] > at)]
    new = np.zeros(len(order), bool)
    new[order[fresh]] = True
    # Different spans with one hash: few, if any at all, so they are told apart one by one.
    seen = set()
    for span in order[~same]:
        key = owner[span], data[start[span] : end[span]].tobytes()
        new[span] = key not in seen
        seen.add(key)
    return new


def _measure(texts: pa.Array) -> list[pa.Array]:
    found = []
    for _, some in slices(texts.fill_null("")):
        some = some.cast(pa.large_string())
        offsets = np.frombuffer(some.buffers()[1], np.int64, len(some) + 1, some.offset * 8)
        data = np.frombuffer(some.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        classes = CLASSES[data]
        inside = np.concatenate([classes & IN_WORD, [0]]).astype(bool)
        before = np.concatenate([[False], inside[:-1]])
        before[offsets] = False
        start = np.flatnonzero(inside & ~before)
        # A word ends before the next separator or, at the end of its text, before the next text.
        stops = ~inside
        stops[offsets] = True
        stops = np.flatnonzero(stops)
        end = stops[np.searchsorted(stops, start, side="right")]
        owner = np.searchsorted(offsets, start, side="right") - 1

        def total(flags: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

        rows = len(some)
        new = distinct_spans(data, start, end, owner)
        found.append(
            [
                np.bincount(owner, minlength=rows), np.bincount(owner[new], minlength=rows), total(classes & CAPITAL != 0),
                total(classes & SYMBOL != 0), total(classes & STARTS_CODE_POINT != 0),
            ]
        )
    return [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found)] if found else [pa.array([], pa.int64())] * 5


def measure_texts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add words, distinct_words, capitals (A-Z), symbols and code_points of every text, all bigint.

    Words are parted by ASCII blanks and case-sensitive. Null counts as an empty text, which has none of these. An
    input column named like a result is replaced; repeated rows are measured each.
    """
    return map_texts(docs, "words bigint, distinct_words bigint, capitals bigint, symbols bigint, code_points bigint", _measure, keep)


def failed_filters() -> Column:
    """The filters A to D that a measured text fails, as bits from the lowest up."""
    fails = ["words < 100", "100 * distinct_words < 80 * words", "100 * capitals > 10 * code_points", "symbols > 0"]
    return F.expr(" + ".join(f"IF({rule}, {1 << bit}, 0)" for bit, rule in enumerate(fails)))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the documents that fail each set of filters: part, failed (bits), n, good, toxic.

    `docs` has doc_id, text and part; `labels` has doc_id, quality and toxic, and marks an id if any of its rows has a 1.
    Filter E fails every row whose text a smaller doc_id has. Copies of a text differ at most in part and labels. So
    all rows are counted as if they were copies, and the first row of every text is then moved to the rows that aren't; no group
    of copies ever meets in one task. Rows without id come last; rows that also share the id count as copies of
    the one with the smallest part and labels.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "part", text.alias("text"), F.sha2(text, 256).alias("digest"))
    measured = measure_texts(rows, ["doc_id", "part", "digest"]).select("doc_id", "part", "digest", failed_filters().alias("failed"))
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    marked = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(mark, F.lit(False)).cast("int")).alias(name) for name, mark in marks.items()))
    labelled = measured.join(marked, "doc_id", "left").fillna(0, list(marks))
    # Every row counts once for its kind and once for its text, whose first row is looked for.
    kind = F.struct("part", "good", "toxic", "failed")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", kind.alias("kind"))
    none = F.lit(None)
    sides = [F.struct(none.alias("digest"), kind.alias("kind"), none.alias("place")), F.struct("digest", none.alias("kind"), place.alias("place"))]
    found = labelled.select(F.inline(F.array(*sides))).groupBy("digest", "kind").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    copy = 1 << FILTERS.index("E")
    first = F.col("first.kind")

    def counted(kind: Column, n: Column, as_copy: int) -> Column:
        return F.struct(kind["part"].alias("part"), kind["good"].alias("good"), kind["toxic"].alias("toxic"), (kind["failed"] + as_copy).alias("failed"), n.cast("bigint").alias("n"))

    moved = F.array(counted(first, F.lit(1), 0), counted(first, F.lit(-1), copy))
    counts = found.select(F.inline(F.when(F.col("digest").isNull(), F.array(counted(F.col("kind"), F.col("n"), copy))).otherwise(moved)))
    return counts.groupBy("part", "failed").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(name)).alias(name) for name in ("good", "toxic"))).where("n > 0")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part of the documents.

    Takes the columns of :func:`failure_counts`. Returns part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost
    and shapley: a row for each part, order and step, also where nothing is removed. No documents give no rows.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[f] for f in order)
        steps += [f"('{name}', {i + 1}, {1 << f}, {sum(1 << g for g in order[:i])})" for i, f in enumerate(order)]
    steps_of_all = F.expr(f"inline(array({', '.join(steps)}))").alias("filter_order", "step", "own", "earlier")
    counts = failure_counts(docs, labels)
    fails, before = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0
    n, removed = F.col("n"), fails & ~before

    def total(rows: Column, value: Column = n) -> Column:
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0)).cast("bigint")

    # Of all orders, one in as many as it fails has a given filter remove the row.
    share = n * F.expr(f"{len(steps) // len(FILTERS)} div greatest(bit_count(failed), 1)")
    return counts.select("*", steps_of_all).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~before).alias("kept"), total(removed).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(removed, F.col("good")).alias("good_lost"),
        total(removed, F.col("toxic")).alias("toxic_lost"), total(fails, share).alias("shapley"),
    )
