"""Score texts for toxicity: boosted trees over a few dense features, calibrated by isotonic regression.

Features are the densities of insults from a fixed list and from one learned from the labels, insults near a word
that addresses the reader, disguised insults, and the shares of capitals, punctuation and letters mixed with symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import column, map_texts, others
from hotgrid.llm.wordhash import NOT_ALPHANUMERIC, Words, slices
from hotgrid.session import cut_lineage

#: Common insults in English, German, French and Spanish.
INSULTS = """
    clown coward creep degenerate disgusting dumb dumbass fool freak garbage idiot idiotic imbecile jerk loser lunatic
    moron moronic pathetic pig rat scum scumbag stupid trash twat ugly vermin weirdo worthless
    abschaum arschloch dummkopf idioten mistkerl trottel versager
    abruti connard connasse crétin imbécile salaud
    cabrón cretino estúpido estúpida gilipollas idiota imbécil pendejo
""".split()
#: Words that address the reader.
YOU = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()
NEAR = 5
#: Labelled documents that the model is trained on, about.
SAMPLE = 12_000
#: A learned insult is in so many toxic documents at least and rarely in others, and so many standard deviations beyond chance.
LEAST_DOCUMENTS, LEAST_PRECISION, LEAST_DEVIATIONS, MOST_WORDS = 5, 0.8, 4.0, 1000
FEATURES = ("insults", "learned", "any", "near", "disguised", "capitals", "punctuation", "mixed", "length")
_DISGUISE = np.arange(256, dtype=np.uint8)
_DISGUISE[list(b"013457@$!|")] = list(b"oieastasil")
_KIND = np.zeros(256, np.uint8)  # 1: capital, 2: small or non-ASCII letter, 3: punctuation, 4: digit
_KIND[0x21:0x7F] = 3
_KIND[0x30:0x3A], _KIND[0x41:0x5B], _KIND[0x61:0x7B], _KIND[0x80:] = 4, 1, 2, 2


def hash_words(words: list[str]) -> np.ndarray:
    return np.unique(Words(pa.array(words, pa.string()), NOT_ALPHANUMERIC).hash)


def text_features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of features for each text."""
    insults, you, rows = hash_words(INSULTS), hash_words(YOU), []
    every = np.union1d(insults, learned)
    for _, part in slices(texts):
        words = Words(part, NOT_ALPHANUMERIC)
        hit, ours, address = (np.isin(words.hash, known) for known in (insults, learned, you))
        spoken = np.concatenate([[0], np.cumsum(address)])
        at = np.arange(len(address))
        near = (hit | ours) & (spoken[np.minimum(at + NEAR + 1, len(address))] > spoken[np.maximum(at - NEAR, 0)])
        plain = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(words.offsets), pa.py_buffer(_DISGUISE[words.data]))
        shown = Words(plain, NOT_ALPHANUMERIC)
        kind = _KIND[words.data]
        letter = (kind == 1) | (kind == 2)
        mixed = np.zeros(len(kind), bool)
        mixed[1:-1] = letter[:-2] & letter[2:] & (kind[1:-1] >= 3) & ~np.isin(words.data[1:-1], list(b"'-.,"))

        def count(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[edges[1:]] - sums[edges[:-1]]

        n, chars = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(words.offsets), 1)
        found = count(hit | ours, words.first)
        disguised = np.maximum(count(np.isin(shown.hash, every), shown.first) - found, 0)
        by_char = [count(x, words.offsets) / chars for x in (kind == 1, kind == 3, mixed)]
        rows.append(np.stack([count(hit, words.first) / n, count(ours, words.first) / n, np.log1p(found), count(near, words.first) / n, disguised / n, *by_char, np.log1p(n)], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


def add_features(docs: DataFrame, learned: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(learned)

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = text_features(texts, known.value)
        return [pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))]

    return map_texts(docs, "toxic_features array<double>", compute, keep)


def learn_insults(labelled: DataFrame) -> np.ndarray:
    """Hashes of words that occur in toxic documents, hardly in others, and too often for chance; rare ones count too.

    The list is a feature of bounded size: the 1,000 words in the most toxic documents. Repeated rows count once.
    """
    labelled = labelled.distinct()
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
    seen = labelled.select("toxic", word.alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    beyond = F.col("toxic") - share * F.col("n") >= LEAST_DEVIATIONS * F.sqrt(share * (1 - share) * F.col("n"))
    found = seen.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_PRECISION * F.col("n")) & beyond)
    return hash_words([row.word for row in found.orderBy(F.desc("toxic"), "word").limit(MOST_WORDS).collect()])


@dataclass
class Scorer:
    """Learned insults, trees and calibration; without trees, every text gets the same score."""

    insults: np.ndarray
    trees: Model | None
    calibration: Model | None
    constant: float = 0.0

    def score(self, docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Add score, the likelihood from 0 to 1 that a text is toxic. Null counts as an empty text.

        Other columns may have any name; one named score is replaced.
        """
        kept = [column(name) for name in others(docs, ["score"]) if keep is None or name in keep]
        if self.trees is None:
            return docs.select(*kept, F.lit(self.constant).alias("score"))
        # As one column, the document's own names can't clash with those of the model.
        packed = docs.select(F.struct(*kept).alias("document"), "text")
        featured = add_features(packed, self.insults, ["document"]).withColumn("toxic_features", array_to_vector("toxic_features"))
        raw = with_raw_score(self.trees, featured)
        return self.calibration.transform(raw).select("document.*", F.least(F.greatest("toxic_calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def with_raw_score(trees: Model, featured: DataFrame) -> DataFrame:
    return trees.transform(featured).withColumn("toxic_raw", vector_to_array("toxic_probability")[1])


def rows_or_all(rows: DataFrame, condition: str) -> DataFrame:
    """The rows that meet the condition, or all if none does, as with very few texts."""
    chosen = rows.where(condition)
    return rows if chosen.isEmpty() else chosen


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Scorer:
    """Fit a scorer to documents (doc_id, text) and labels (doc_id, toxic).

    About `sample` labelled documents are used, chosen by a hash; three quarters teach insults and train the trees, the
    others calibrate them. Repeated texts stay on one side. Null labels are left out, and an id with several labels counts as toxic if one says so.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rate = sample / max(marked.count(), 1)
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(min(rate, 1.0) * (1 << 20))))
    # The drawn labels are few by construction, so they go to the documents and not the texts to them.
    chosen = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic"))
    share = chosen.agg(F.avg("toxic")).first()[0]
    if share in (None, 0.0, 1.0):
        return Scorer(np.zeros(0, np.uint64), None, None, share or 0.0)
    parted = chosen.withColumn("fits", F.pmod(F.xxhash64("text"), F.lit(4)) > 0)
    insults = learn_insults(parted.where("fits").drop("fits"))
    rows = add_features(parted, insults, ["toxic", "fits"]).withColumn("toxic_features", array_to_vector("toxic_features"))
    rows = cut_lineage(rows.coalesce(4))
    learner = GBTClassifier(featuresCol="toxic_features", labelCol="toxic", predictionCol="toxic_guess", maxIter=12, maxDepth=3, stepSize=0.3, seed=5)
    trees = learner.setProbabilityCol("toxic_probability").setRawPredictionCol("toxic_margin").fit(rows_or_all(rows, "fits"))
    held = with_raw_score(trees, rows_or_all(rows, "not fits"))
    calibration = IsotonicRegression(featuresCol="toxic_raw", labelCol="toxic", predictionCol="toxic_calibrated").fit(held)
    return Scorer(insults, trees, calibration)
