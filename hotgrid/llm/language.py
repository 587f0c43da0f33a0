"""Tell the language of texts with unigram models over the pieces of a fixed vocabulary.

Each language has a probability for every piece. A word's probability is the sum over all its segmentations
into pieces, found by a forward pass; the piece probabilities are trained by expectation maximisation over the
same sums. Words are spelled in bytes with a blank in front, so any text can be segmented.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.columns import WORD, column, map_texts, with_results
from hotgrid.llm.wordhash import Words, byte_sums, mix, slices, span_hashes

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LONGEST_PIECE = 8
#: Words beyond this many bytes are summed in runs of that length, so that one endless word doesn't hold up the others.
LONGEST_RUN = 4096
#: Documents that a model is trained on: about so many for each language.
SAMPLE = 400
STEPS = 4
UNKNOWN = "und"
#: The share of all languages' probability that the likeliest one needs for a text to count as written in it.
CERTAIN = 0.5


def read_pieces(path: str | None = None) -> list[bytes]:
    """The lower-case pieces of up to 8 bytes of a rank file; every single byte is among them."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    kept = {p for p in pieces if len(p) <= LONGEST_PIECE and p == p.lower()}
    return sorted(kept | {bytes([b]) for b in range(256)})


class Pieces:
    """Finds the pieces of a vocabulary in a stream of bytes."""

    def __init__(self, pieces: list[bytes]):
        stream = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = span_hashes(byte_sums(stream), ends - [len(p) for p in pieces], ends)
        self.order = np.argsort(hashes)
        self.hashes, self.count = hashes[self.order], len(pieces)
        self.filled = np.zeros(1 << 22, bool)
        self.filled[hashes >> np.uint64(42)] = True

    def find(self, sums: np.ndarray, length: int) -> np.ndarray:
        """The piece of this length that starts at each position; `count` where there is none."""
        starts = np.arange(max(len(sums) - length, 0))
        hashes = span_hashes(sums, starts, starts + length)
        found = np.full(len(sums), self.count, np.int32)
        maybe = np.flatnonzero(self.filled[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), self.count - 1)
        same = self.hashes[at] == hashes[maybe]
        found[maybe[same]] = self.order[at[same]]
        return found


class Lattice:
    """All segmentations of some words, given by their bytes, in order of length.

    The summed probability up to a byte is held as its ratio to that up to the byte before, which neither grows nor
    shrinks with the length of a word.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        size = end - start + 1
        offset = np.cumsum(size) - size
        inside = np.arange(size.sum()) - np.repeat(offset, size)
        stream = np.where(inside == 0, 0x20, data[np.maximum(np.repeat(start, size) + inside - 1, 0)]).astype(np.uint8)
        runs = -(-size // LONGEST_RUN)
        self.word = np.repeat(np.arange(len(size)), runs)
        begin = np.repeat(offset, runs) + LONGEST_RUN * (np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs))
        length = np.minimum(np.repeat(offset + size, runs) - begin, LONGEST_RUN)
        order = np.argsort(-length, kind="stable")
        self.word, self.begin, length = self.word[order], begin[order], length[order]
        self.longest = int(length.max(initial=0))
        sums = byte_sums(stream)
        self.pieces = [pieces.find(sums, n) for n in range(1, LONGEST_PIECE + 1)]
        #: How many runs have at least so many bytes.
        self.open = np.searchsorted(-length, -np.arange(self.longest + 2), side="right")

    def edges(self, at: int) -> list[tuple[int, np.ndarray]]:
        """For pieces that end after byte `at` of the open runs, the shortest first: where they start, and which they are."""
        runs = self.begin[: self.open[at]]
        return [(at - n, self.pieces[n - 1][runs + at - n]) for n in range(1, min(at, LONGEST_PIECE) + 1)]

    def ratios(self, chance: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each number of bytes, by how much the summed probability of the open runs changes with the last one, by language."""
        last: dict[int, np.ndarray] = {}
        for at in range(1, self.longest + 1):
            total, earlier = 0.0, 1.0
            for low, piece in self.edges(at):
                total = total + earlier * chance[piece]
                if low:
                    earlier = earlier / last[low][: len(piece)]
            last[at] = total
            last.pop(at - LONGEST_PIECE, None)
            yield at, total

    def log_likelihood(self, chance: np.ndarray, words: int) -> np.ndarray:
        """Natural log of each word's summed probability, by language."""
        total, logs = np.zeros((words, chance.shape[1])), np.zeros((len(self.begin), chance.shape[1]))
        for at, ratio in self.ratios(chance):
            logs[: len(ratio)] += np.log(ratio)
        np.add.at(total, self.word, logs)
        return total

    def expected_counts(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in all segmentations of the words, weighted by language.

        From the last byte back, the chance that a piece ends at a byte is shared out over the pieces that can.
        """
        counts, ratios = np.zeros_like(chance), dict(self.ratios(chance))
        ends = {at: np.zeros_like(ratio) for at, ratio in ratios.items()} | {0: np.zeros((len(self.begin), chance.shape[1]))}
        for at in range(self.longest, 0, -1):
            ended = slice(self.open[at + 1], self.open[at])
            ends[at][ended] = weight[self.word[ended]]
            share = ends[at] / ratios[at]
            for low, piece in self.edges(at):
                used = share * chance[piece]
                ends[low][: len(piece)] += used
                if low:
                    share = share / ratios[low][: len(piece)]
                for language in range(chance.shape[1]):
                    counts[:, language] += np.bincount(piece, used[:, language], len(chance))
        return counts


@dataclass
class Model:
    """Languages, pieces, and the probability of every piece by language, with a last row of zeros for no piece."""

    languages: list[str]
    pieces: Pieces
    chance: np.ndarray

    def classify(self, texts: pa.Array) -> list[pa.Array]:
        """The likeliest language of each text and its share of the probability of all."""
        names, scores = [], []
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        for at, part in slices(pc.utf8_lower(texts), 4 << 20):
            if not self.languages:
                names.extend([UNKNOWN] * len(part))
                scores.extend([0.0] * len(part))
                continue
            words = Words(part)
            _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
            each = Lattice(self.pieces, words.data, words.start[first], words.end[first]).log_likelihood(self.chance, len(first))[which]
            sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(each, axis=0)])
            total = sums[words.first[1:]] - sums[words.first[:-1]]
            share = np.exp(total - total.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            for row, best in enumerate(share.argmax(axis=1)):
                known = letters[at + row]
                names.append(self.languages[best] if known else UNKNOWN)
                scores.append(float(share[row, best]) if known else 0.0)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]


def train(labelled: DataFrame, vocabulary: str | None = None, sample: int = SAMPLE) -> Model:
    """Fit a model to rows (text, lang); null languages and texts are left out.

    Words are counted over about `sample` different texts of each language, chosen by a hash, or all if there are fewer. Copies
    and repeated rows count once. The sampling rates, one number for each language, go to all tasks, so that no other text is moved.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    rates = rows.groupBy("lang").agg((F.lit(float(sample)) / F.approx_count_distinct(F.xxhash64("text"))).alias("rate"))
    chosen = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)).join(F.broadcast(rates), "lang").where("draw < rate")
    chosen = chosen.dropDuplicates(["lang", "text"])
    words = chosen.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count().toArrow()
    counts = counts.set_column(1, "word", pc.utf8_lower(counts["word"])).combine_chunks()
    pieces = Pieces(read_pieces(vocabulary))
    languages = sorted(set(counts["lang"].to_pylist()))
    if not languages:
        return Model([], pieces, np.zeros((pieces.count + 1, 0)))
    spelled = pc.unique(counts["word"])
    weight = np.zeros((len(spelled), len(languages)))
    at = pc.index_in(counts["word"], spelled).to_numpy(), pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    np.add.at(weight, at, counts["count"].to_numpy())
    large = spelled.cast(pa.large_string())
    offsets = np.frombuffer(large.buffers()[1], np.int64, len(large) + 1, large.offset * 8)
    lattice = Lattice(pieces, np.frombuffer(large.buffers()[2], np.uint8), offsets[:-1], offsets[1:])
    chance = np.full((pieces.count + 1, len(languages)), 1 / pieces.count)
    for _ in range(STEPS):
        chance[-1] = 0
        seen = lattice.expected_counts(chance, weight)[:-1]
        shared = seen.sum(axis=1, keepdims=True)
        # A piece unknown to one language keeps a small share of its use in all.
        chance[:-1] = seen + 0.01 * shared * seen.sum(axis=0) / max(shared.sum(), 1) + 0.01
        chance[:-1] /= chance[:-1].sum(axis=0)
    chance[-1] = 0
    return Model(languages, pieces, chance)


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score, the model's certainty from 0 to 1.

    Texts that are null or have no letter are "und" with score 0. An input column named like a result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "lang_pred string, score double", lambda texts: shared.value.classify(texts), keep)


def keep_languages(docs: DataFrame, model: Model, languages: Collection[str] | None = None, certainty: float = CERTAIN) -> DataFrame:
    """Keep the documents whose likeliest language is among `languages` (default: all of the model) and certain enough.

    Documents keep their columns. Null texts and those without letters are never kept; repeated rows are judged each.
    """
    marked = with_results(docs, {"wanted language": F.col("text")})
    shared, wanted = docs.sparkSession.sparkContext.broadcast(model), pa.array(sorted(model.languages if languages is None else languages), pa.string())

    def judge(texts: pa.Array) -> list[pa.Array]:
        found, score = shared.value.classify(texts)
        return [pc.and_(pc.is_in(found, wanted), pc.greater_equal(score, certainty))]

    return map_texts(marked, "`wanted language` boolean", judge).where("`wanted language`").select(*map(column, docs.columns))
