"""Find personal data: known forms, and identifiers that stand where known ones do.

E-mail and IP addresses, card and phone numbers are found by their form and are the seeds. The two words
before a seed are a pattern. Patterns and the identifiers they introduce form a graph on which trust spreads: a pattern is
as good as what follows it, an identifier as good as its best pattern. Identifiers of no known form that follow a trusted
pattern are reported too, and are seeds in turn for as long as this brings up new patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import with_results
from hotgrid.session import cut_lineage

_LOCAL = "A-Za-z0-9._%+-"
#: A part of up to 255, with any leading zeros.
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Each form as a pattern. Repeats take all they can and never give back, so long runs cost linear time.
FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any other identifier: six or more digits and capitals with single blanks, dots or dashes between groups. A group that goes on in
#: other letters is the next word and no part of it. Where capitals run on for too long, only groups with a digit count.
_NEXT = (r"[0-9A-Z]++(?![\p{L}\p{M}@])", r"[A-Z]*+[0-9][0-9A-Z]*+(?![\p{L}\p{M}@])")
_GROUPS = "|".join(rf"(?:(?:[\x20.-](?={group}))?[0-9A-Z]){{5,33}}+(?![\p{{L}}\p{{M}}0-9@])" for group in _NEXT)
IDENTIFIER = rf"(?<![A-Za-z0-9+.@-])[A-Z]{{0,4}}+[0-9](?:{_GROUPS})"
#: Short patterns; texts without a match have none of the form.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "other": r"[0-9][\x20.-]?[0-9A-Z]"}
STEPS = 3
#: A trusted pattern introduces so many different seeds at least, and is followed by trusted identifiers this often.
LEAST_SEEDS, LEAST_TRUST = 5, 0.8
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Start, end, value and the two words before each match, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(done: Column, pair: Column) -> Column:
        start = done["end"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        before = F.lower(F.regexp_extract(F.right(pair["gap"], F.lit(60)), r"(\S+\s+\S+)\s*$", 1))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPAN)
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda pair: pair["value"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(hint) & text.rlike(pattern), spans).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number fits."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(16, 19) & _luhn(digits)
    return F.char_length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def known_forms(text: Column) -> dict[str, Column]:
    """The valid matches of each form."""
    return {kind: F.filter(_matches(text, pattern, HINTS[kind]), lambda span: _is_valid(kind, span["value"])) for kind, pattern in FORMS.items()}


def _score(trust: DataFrame) -> DataFrame:
    """How good each pattern is, and its number of seeds."""
    return trust.groupBy("before").agg((F.sum("trust") / (F.count("*") + 1)).alias("good"), F.sum(F.col("seed").cast("int")).alias("seeds"))


def _spread_trust(links: DataFrame) -> DataFrame:
    """Trusted patterns, given rows (before, value, seed, sure); `sure` identifiers are fully trusted."""
    trust = links.withColumn("trust", F.col("sure").cast("double"))
    for _ in range(STEPS - 1):
        best = links.join(_score(trust).where("seeds > 0"), "before").groupBy("value").agg(F.max("good").alias("best"))
        trust = cut_lineage(links.join(best, "value", "left").withColumn("trust", F.when(F.col("sure"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))).drop("best"))
    return cut_lineage(_score(trust).where((F.col("seeds") >= LEAST_SEEDS) & (F.col("good") >= LEAST_TRUST)).select("before"))


def trusted_patterns(facts: DataFrame) -> DataFrame:
    """Patterns (before) that introduce many seeds and hardly anything else.

    `facts` has (before, value, seed) for every identifier. Equal ones are counted once, so copied texts add no trust.
    An identifier becomes a seed once half of the patterns before it are trusted; dates and the like, which stand
    anywhere, thus don't. What looks like many such seeds of the same pattern is trusted as they are, as most
    identifiers occur only once.
    """
    links = cut_lineage(facts.where("before != ''").groupBy("before", "value").agg(F.max("seed").alias("seed")))
    patterns = _spread_trust(links.withColumn("sure", F.col("seed")))
    shape = F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[A-Z]", "A")
    n_found = 0
    while True:
        unseen = links.where("not seed").join(patterns.withColumn("trusted", F.lit(1)), "before", "left")
        found = cut_lineage(unseen.groupBy("value").agg((2 * F.count("trusted") >= F.count("*")).alias("found")).where("found"))
        n_before, n_found = n_found, found.count()
        if n_found == n_before:
            return patterns
        grown = links.join(found, "value", "left").select("before", "value", (F.col("seed") | F.col("found").isNotNull()).alias("seed"), "found", shape.alias("shape"))
        alike = grown.groupBy("before", "shape").agg((F.count("found") >= LEAST_SEEDS).alias("alike")).where("alike")
        sure = F.col("seed") | F.col("alike").isNotNull()
        patterns = _spread_trust(cut_lineage(grown.join(alike, ["before", "shape"], "left").select("before", "value", "seed", sure.alias("sure"))))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns, and for each kind (email, ip, card, phone, other) an array of start, end and value.

    Positions are in code points. Kinds may overlap each other, but "other" identifiers overlap nothing. Null
    and empty texts have none. An input column named like a result is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = with_results(docs.select(*keep, text.alias("text")), known_forms(F.col("text")) | {"other": _matches(F.col("text"), IDENTIFIER, HINTS["other"])})
    free = F.filter("other", lambda o: ~F.exists(F.concat(*FORMS), lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    kept = [name for name in keep if name.lower() not in HINTS]
    # The numbers are written with the rows, so they stay the same from here on.
    found = cut_lineage(spans.select(*kept, *FORMS, free.alias("other"), F.monotonically_increasing_id().alias("row number")))
    seeds = found.select(F.explode(F.concat(*FORMS)).alias("span"), F.lit(True).alias("seed"))
    others = found.select("row number", F.explode("other").alias("span"))
    facts = seeds.union(others.select("span", F.lit(False))).select("span.before", "span.value", "seed")
    unseen = others.withColumn("before", F.col("span.before")).join(trusted_patterns(facts), "before").groupBy("row number").agg(F.collect_list("span").alias("unseen"))
    joined = found.drop("other").join(unseen, "row number", "left").withColumn("other", F.coalesce("unseen", F.array().cast(_SPAN)))
    plain = {kind: F.transform(F.array_sort(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))) for kind in HINTS}
    return joined.select(*kept, *(column.alias(kind) for kind, column in plain.items()))
