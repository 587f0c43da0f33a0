"""Document fingerprints: a hash tree over the parts of a text.

Lines are the sections of a text. Their parts end where the text itself says so, after words with a certain hash, so an inserted or
deleted word changes the parts around it and no others. Parts are hashed, sections hash their parts, and the root hashes
the sections. Equal roots mean equal texts; from the root down, sections and then parts that differ show where an edit lies.
A fingerprint is written as `root|section:part.part/section:part`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.columns import with_results

#: A word with the blanks after it. Marks of sentence ends close a word where no blank does, and very long ones are cut after 40 characters.
#: Their characters are told by a look ahead: Java tests a class that excludes blanks and several marks much more slowly.
WORD = r"(?:(?![。，、！？；：])\S){1,40}+[。，、！？；：]*+\s*+|[。，、！？；：]++\s*+|\s++"
#: One word in four ends a part.
ENDS = 4
#: Ranges of documents that are sorted on their own: at least so many, and more for more text than this in each.
_RANGES, _RANGE_BYTES = 256, 64 << 20


def _parts(line: Column) -> Column:
    """The parts of a line; as lines hold no line break, one can mark where a part ends."""
    marked = F.transform(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)), lambda word: F.when(F.crc32(F.rtrim(word).cast("binary")) % ENDS == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    return F.split(F.rtrim(F.array_join(marked, ""), F.lit("\n")), "\n", -1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.transform(_parts(line), F.md5))
    hashed = F.transform(sections, lambda parts: F.struct(F.md5(F.array_join(parts, "")).alias("own"), F.array_join(F.transform(parts, lambda part: F.substring(part, 1, 6)), ".").alias("parts")))
    # Root and sections are both read from fields of one array. Spark computes it once, but would repeat it if one of them were derived by a lambda.
    written = F.transform(hashed, lambda s: F.struct(s["own"], F.concat(F.substring(s["own"], 1, 8), F.lit(":"), s["parts"]).alias("section")))
    return F.concat(F.md5(F.array_join(written["own"], "")), F.lit("|"), F.array_join(written["section"], "/"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the parts that two fingerprints have in common, 0 to 1; 1 if the texts are equal."""
    a, b = (F.array_distinct(F.regexp_extract_all(x, F.lit("[:.]([0-9a-f]+)"))) for x in (one, other))
    common = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b), F.lit(1))
    return F.when(F.substring_index(one, "|", 1) == F.substring_index(other, "|", 1), 1.0).otherwise(common)


def changed_parts(one: Column, other: Column) -> Column:
    """Where `one` differs from `other`: structs of line and part, both from 0.

    The trees are walked from the root: with equal roots nothing is read further, and only sections that `other` lacks are searched for parts that it lacks.
    """
    a, b = (F.split(F.substring_index(x, "|", -1), "/") for x in (one, other))
    known = F.regexp_extract_all(other, F.lit("[:.]([0-9a-f]+)"))

    def search(section: Column, line: Column) -> Column:
        parts = F.split(F.substring_index(section, ":", -1), "[.]")
        places = F.transform(parts, lambda part, at: F.when(~F.array_contains(known, part), F.struct(line.alias("line"), at.alias("part"))))
        return F.when(~F.array_contains(b, section), F.array_compact(places))

    found = F.flatten(F.array_compact(F.transform(a, search)))
    return F.when(F.substring_index(one, "|", 1) != F.substring_index(other, "|", 1), found).otherwise(F.slice(found, 1, 0))


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending cuts lie below the value, found in two steps: first among every so many, then among those between."""
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    literal = F.expr("array(" + ", ".join("array(" + ", ".join(f"{cut}L" if cut > -(1 << 63) else f"{cut + 1}L" for cut in block) + ")" for block in blocks) + ")")
    full = F.size(F.filter(F.transform(literal, lambda block: F.element_at(block, -1)), lambda last: last < value))
    return (full * width + F.coalesce(F.size(F.filter(F.get(literal, full), lambda cut: cut < value)), F.lit(0))).cast("int")


def with_next(docs: DataFrame, carry: Column) -> DataFrame:
    """Add `own`, a struct derived from each document, and `next`, that of the document with the next lower doc_id, after the last the first.

    The ids are cut into ranges of about equal row counts, as many as the texts need, each range is sorted on its own, and
    its last row takes the first row of the range below. Null ids come last, in ranges of their own by their text's hash, which also
    orders rows that share an id.
    """
    rows = docs.withColumn("next id", F.col("doc_id").cast("bigint")).withColumn("next tie", F.xxhash64("text"))
    ranges = max(_RANGES, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _RANGE_BYTES)
    cuts = rows.agg(F.percentile_approx("next id", [i / ranges for i in range(1, ranges)], 40 * ranges)).first()[0] or []
    null_range = -1 - F.shiftright("next tie", 56) - 128
    rows = rows.withColumn("next range", F.when(F.col("next id").isNull(), null_range).otherwise(_range_of(F.col("next id"), sorted(set(cuts)))))
    place = F.struct((-F.coalesce("next id", F.lit(0))).alias("id"), F.col("next tie").alias("tie"))
    # At most one row for each range: its first document, and the next higher range, whose last row it follows.
    tops = rows.groupBy("next range").agg(F.min(place).alias("first"))
    higher = F.lead("next range").over(Window.orderBy("next range"))
    tops = tops.select("next range", "first", F.coalesce(higher, F.min("next range").over(Window.partitionBy())).alias("follows"))
    heads = rows.withColumn("first", place).join(F.broadcast(tops), ["next range", "first"]).dropDuplicates(["next range"])
    heads = heads.select(F.col("follows").alias("next range"), carry.alias("head"))
    following = F.lead("own").over(Window.partitionBy("next range").orderBy(place))
    return rows.withColumn("own", carry).withColumn("next", following).join(heads, "next range").withColumn("next", F.coalesce("next", "head")).drop("next id", "next tie", "next range", "head")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last third is the start of the next document.

    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited and near_next. Null texts
    count as empty and have one fingerprint; equal texts have equal ones, however often they occur.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_next(docs.select("doc_id", text.alias("text")), F.struct("text", fingerprint(F.col("text")).alias("fingerprint")))
    rows = rows.withColumn("text", F.col("own.text")).withColumn("fingerprint", F.col("own.fingerprint"))
    n_chars = F.char_length("text")
    replaced = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - replaced), F.substring(F.col("next.text"), F.lit(1), replaced))
    rows = with_results(rows, {"n_chars": n_chars.cast("bigint"), "edited_text": edited})
    rows = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
    return rows.select(
        "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )
