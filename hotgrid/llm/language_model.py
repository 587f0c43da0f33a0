"""Score texts with a log-bilinear language model and with plain word counts.

Word counts come from all training texts. Every word belongs to a class: the most frequent ones are classes of their own, and
the others share one with the words that end like them. Both kinds grow in number with the square root of the vocabulary. The model
predicts each token's class from the two classes before it, and the word within its class by its count, so every word,
however rare, has a place as a target and in contexts.

Tasks train on their own texts by noise-contrastive estimation from one common start, and the results are averaged; each
round does so with another part of the texts and starts from the average before. As scores of two places add up, the normalisers of all
pairs of classes are one matrix product, and the probabilities of all tokens sum to one.

Counts of frequent words are broadcast, those of the others are joined, so the vocabulary has no limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import map_texts
from hotgrid.llm.wordhash import LOWER, Words, mix, slices
from hotgrid.session import cut_lineage

#: The token that ends every text.
END = mix(np.array([0], np.uint64) + np.uint64(0xE0D))[0]
FACTORS = 24
#: Classes of single words, and of words that end alike, at most; the table of normalisers then has 150 MB.
OWN, SHARED = 4096, 2048
#: Rounds of training and averaging, each on its share of the texts.
ROUNDS = 3
#: Words whose counts are broadcast, at most.
FREQUENT = 1 << 18
#: Tokens drawn by frequency for a batch, its size, and the step size of the first round, which falls with each further one.
NOISE, BATCH, RATE = 128, 2048, 0.1
_SLICE = 4 << 20


class Lookup:
    """Finds hashes in a fixed set; `at` is -1 for others."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.filled = np.zeros(1 << 22, bool)
        self.filled[hashes >> np.uint64(42)] = True

    def at(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1, np.int64)
        if len(self.hashes):
            maybe = np.flatnonzero(self.filled[hashes >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            same = self.hashes[place] == hashes[maybe]
            found[maybe[same]] = self.order[place[same]]
        return found


def token_stream(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all tokens, each text closed by an end, where every text starts, and the tokens' endings."""
    texts = np.arange(len(words.first) - 1)
    stream, endings = np.full(len(words.hash) + len(texts), END), np.zeros(len(words.hash) + len(texts), np.int32)
    place = np.arange(len(words.hash)) + np.repeat(texts, np.diff(words.first))
    stream[place] = words.hash
    # The last three bytes, as one number.
    for back in (1, 2, 3):
        endings[place] = endings[place] << 8 | LOWER[words.data[np.maximum(words.end - back, words.start)]]
    return stream, words.first[:-1] + texts, endings


def shared_class(endings: np.ndarray, shared: int) -> np.ndarray:
    """The class, from 0, that words with these endings share."""
    return (mix(endings.astype(np.uint64)) % np.uint64(shared)).astype(np.int64)


def before(classes: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before each token; ends stand before every text."""
    one, two = np.full_like(classes, end), np.full_like(classes, end)
    one[1:], two[2:] = classes[:-1], classes[:-2]
    one[starts] = two[starts] = end
    after = starts[starts + 1 < len(classes)] + 1
    two[after] = end
    return one, two


def count_tokens(texts: DataFrame) -> DataFrame:
    """Rows (token, n, ending) over the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0), _SLICE):
                stream, _, endings = token_stream(Words(part))
                tokens, first, n = np.unique(stream, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n), pa.array(endings[first])], names=["token", "n", "ending"])

    found = texts.select("text").mapInArrow(count, "token bigint, n bigint, ending int")
    return found.groupBy("token").agg(F.sum("n").alias("n"), F.max("ending").alias("ending"))


def _group_sums(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of the index, and the sum of the rows of each."""
    order = np.argsort(index, kind="stable")
    kinds, first = np.unique(index[order], return_index=True)
    return kinds, np.add.reduceat(rows[order], first, axis=0)


class Trainer:
    """Noise-contrastive estimation of the factors of contexts (one and two places before) and targets."""

    def __init__(self, share: np.ndarray, start: np.ndarray, rate: float):
        self.rate = rate
        self.noise, self.draw = share / share.sum(), np.random.default_rng(11)
        self.until = np.cumsum(self.noise)
        self.factors = [x.astype(np.float32) for x in np.split(start, [FACTORS, 2 * FACTORS], axis=1)]
        self.seen = [np.full_like(x, 1e-6) for x in self.factors]

    def learn(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> None:
        """One step on a batch: tell its tokens from others drawn by frequency, which the whole batch shares."""
        near, far, out = self.factors
        drawn = np.minimum(np.searchsorted(self.until, self.draw.random(NOISE)), len(self.noise) - 1)
        expected = np.log(NOISE * self.noise).astype(np.float32)
        # A last factor of one takes the bias of each class.
        context = np.hstack([near[one] + far[two], np.ones((len(one), 1), np.float32)])
        right = np.einsum("ij,ij->i", context, out[target]) - expected[target]
        wrong = context @ out[drawn].T - expected[drawn]
        up, down = 1 / (1 + np.exp(right))[:, None], -1 / (1 + np.exp(-wrong))
        on_context = (up * out[target] + down @ out[drawn])[:, :-1]
        on_out = np.vstack([up * context, down.T @ context])
        steps = _group_sums(one, on_context), _group_sums(two, on_context), _group_sums(np.concatenate([target, drawn]), on_out)
        for value, (kinds, step), seen in zip(self.factors, steps, self.seen, strict=True):
            step /= len(target)
            seen[kinds] += step * step
            value[kinds] += self.rate * step / np.sqrt(seen[kinds])


def first_factors(share: np.ndarray) -> np.ndarray:
    """Where training starts: small random factors, and a bias by frequency."""
    factors = np.random.default_rng(11).normal(0, 0.1, (len(share), 3 * FACTORS))
    return np.hstack([factors, np.log(share / share.sum())[:, None]])


def train_factors(texts: DataFrame, own: np.ndarray, share: np.ndarray, factors: np.ndarray, turn: int) -> np.ndarray:
    """Train on one part of the texts and average over tasks: a row of factors and bias for each class, shared ones first."""
    shared = texts.sparkSession.sparkContext.broadcast((own, share, factors))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, share, factors = shared.value
        lookup, model, n = Lookup(own), Trainer(share, factors, RATE / (1 + turn)), 0
        end = len(share) - len(own)
        for batch in batches:
            for _, part in slices(batch.column(0), _SLICE):
                stream, starts, endings = token_stream(Words(part))
                target = classes_of(lookup.at(stream), endings, end, len(own))
                one, two = before(target, starts, end)
                for low in range(0, len(target), BATCH):
                    model.learn(one[low : low + BATCH], two[low : low + BATCH], target[low : low + BATCH])
                n += len(target)
        if n:
            rows = np.hstack(model.factors)
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), values, pa.array(np.full(len(rows), n))], names=["class", "row", "n"])

    part = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
    learned = part.mapInArrow(learn, "class bigint, row array<float>, n bigint")
    mean = [(F.sum(F.col("row")[i] * F.col("n")) / F.sum("n")).alias(f"v{i}") for i in range(3 * FACTORS + 1)]
    rows = learned.groupBy("class").agg(*mean).toArrow().sort_by("class")
    return np.stack([rows[f"v{i}"].to_numpy() for i in range(3 * FACTORS + 1)], axis=1) if len(rows) else factors


def classes_of(own: np.ndarray, endings: np.ndarray, shared: int, singles: int) -> np.ndarray:
    """The class of each token from its place among the frequent ones (-1: none): shared classes first, single words after them."""
    return np.where((own >= 0) & (own < singles), own + shared, shared_class(endings, shared))


@dataclass
class Model:
    """Counts of frequent tokens, of which the first ones (the end above all) are classes, and what gives natural log probabilities by class."""

    counts: DataFrame
    train_tokens: int
    distinct: int
    frequent: Lookup
    logs: np.ndarray
    singles: int
    #: For each shared class, log10 of what the counts of its words are divided by.
    rest: np.ndarray
    least: int
    near: np.ndarray
    far: np.ndarray
    out: np.ndarray
    whole: np.ndarray

    def by_class(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log10 probability of each class after the two classes before it."""
        found = np.empty(len(target))
        for low in range(0, len(target), 1 << 16):
            a, b, c = (x[low : low + (1 << 16)] for x in (one, two, target))
            found[low : low + (1 << 16)] = np.einsum("ij,ij->i", self.near[a] + self.far[b], self.out[c, :-1]) + self.out[c, -1] - self.whole[a, b]
        return found / np.log(10)


def normalisers(near: np.ndarray, far: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Natural log of the summed scores of all classes after each pair of classes."""
    one, two = near @ out[:, :-1].T + out[:, -1], far @ out[:, :-1].T
    most = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
    sums = np.exp(one - most[0]) @ np.exp(two - most[1]).T
    return np.log(np.maximum(sums, np.finfo(np.float32).tiny)) + most[0] + most[1].T


def train(texts: DataFrame) -> Model:
    """Count the tokens of the column text and fit the class model; a null text counts as empty."""
    counts = cut_lineage(count_tokens(texts))
    steps = [F.sum((F.col("n") >= 1 << i).cast("bigint")).alias(f"s{i}") for i in range(48)]
    total, distinct, *at_least = counts.agg(F.sum("n"), F.count("*"), *steps).first()
    least = 1 << next(i for i, n in enumerate(at_least) if (n or 0) <= FREQUENT)
    rows = counts.where(F.col("n") >= least).toArrow()
    tokens, n, endings = rows["token"].to_numpy().view(np.uint64), rows["n"].to_numpy(), rows["ending"].to_numpy()
    # The end is a class in any case, and frequent words follow it.
    order = np.lexsort([tokens, -n, tokens != END])
    tokens, n, endings = tokens[order], n[order], endings[order]
    if not len(tokens) or tokens[0] != END:
        tokens, n, endings = (np.concatenate([[first], x]) for first, x in ((END, tokens), (0, n), (0, endings)))
        tokens = tokens.astype(np.uint64)
    size = math.isqrt(distinct)
    singles, shared = min(max(size, 64), OWN, len(tokens)), min(max(size // 2, 32), SHARED)
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    at = shared_class(by_ending["ending"].to_numpy(), shared)
    rest, kinds = (np.bincount(at, by_ending[name].to_numpy(), shared) for name in ("n", "kinds"))
    at = shared_class(endings[:singles], shared)
    rest, kinds = rest - np.bincount(at, n[:singles], shared), kinds - np.bincount(at, n[:singles] > 0, shared)
    share = np.concatenate([rest + 1, n[:singles] + 1]).astype(float)
    factors = first_factors(share)
    for turn in range(ROUNDS if total else 0):
        factors = train_factors(texts, tokens[:singles], share, factors, turn)
    near, far, out = (np.ascontiguousarray(x, np.float32) for x in np.split(factors, [FACTORS, 2 * FACTORS], axis=1))
    return Model(
        counts.where(F.col("n") < least).select("token", "n"), int(total or 0), int(distinct), Lookup(tokens), np.log10(n + 0.5), singles,
        np.log10(rest + 0.5 * (kinds + 1)), least, near, far, out, normalisers(near, far, out),
    )


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The kept columns with n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities of whole texts, their end included: base_score by word counts alone, score by the
    model. Null and empty texts have one token, the end. An input column named like a result is replaced.
    """
    rare_counts, train_tokens, distinct = model.counts, model.train_tokens, model.distinct
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, counts=None))

    def compute(texts: pa.Array) -> list[pa.Array]:
        m, columns = shared.value, [[] for _ in range(5)]
        for _, part in slices(texts, _SLICE):
            stream, starts, endings = token_stream(Words(part))
            at = m.frequent.at(stream)
            known = at >= 0
            logs = np.where(known, m.logs[at], 0.0)
            target = classes_of(at, endings, len(m.rest), m.singles)
            one, two = before(target, starts, len(m.rest))
            by_class = m.by_class(one, two, target)
            other = target < len(m.rest)
            in_class = np.where(other, logs - m.rest[np.where(other, target, 0)], 0.0)
            sums = [np.add.reduceat(x, starts) for x in (known & (m.logs[at] > 0), logs, by_class + in_class)] if len(starts) else [[]] * 3
            rare = np.concatenate([[0], np.cumsum(~known)])
            ends = rare[np.append(starts[1:], len(stream))]
            tokens = pa.ListArray.from_arrays(pa.array(np.append([0], ends).astype(np.int32)), pa.array(stream[~known].view(np.int64)))
            for column, values in zip(columns, [np.diff(np.append(starts, len(stream))), *sums, tokens], strict=True):
                column.append(values if isinstance(values, pa.Array) else pa.array(values))
        return [pa.concat_arrays([c.cast(t) for c in column]) if column else pa.array([], t) for column, t in zip(columns, types, strict=True)]

    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    # The numbers are written with the rows, so they stay the same from here on.
    scored = cut_lineage(map_texts(docs, schema, compute, keep).withColumn("row number", F.monotonically_increasing_id()))
    rare = scored.select("row number", F.explode("rare").alias("token")).join(rare_counts, "token", "left")
    added = rare.groupBy("row number").agg(F.count("n").alias("rare known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare log"))
    log = F.coalesce("rare log", F.lit(0.0))
    every = F.log10(F.lit(train_tokens + 0.5 * (distinct + 1)))
    kept = [f"`{name}`" for name in keep if name in scored.columns and name not in ("n_tokens", "n_known", "base_score", "score", "train_tokens")]
    return scored.join(added, "row number", "left").select(
        *kept,
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + log - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )
