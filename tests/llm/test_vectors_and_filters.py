"""Vector search, vector clusters and the filter audit against plain Python on small invented rows, odd ones included."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotgrid.llm import filter_audit, jobs, nearest_vectors, vector_clusters

VECTOR = "vec_id bigint, embedding array<float>, rank string, `cluster` string, query boolean"


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented vectors on a coarse grid, so that many products tie; repeated rows and ids, other lengths, and unusable ones."""
    draw = random.Random(7)
    rows = [(i, [draw.randint(-4, 4) / 4 for _ in range(8)]) for i in range(400)]
    rows += [rows[3], rows[20], (20, [9.0] * 8), (-5, rows[40][1]), (1000, [0.0] * 8), (1001, None), (1002, []), (1003, [1.0] * 7 + [None])]
    rows += [(1004, [float("nan")] + [1.0] * 7), (1005, [float("inf")] + [1.0] * 7), (None, [1.0] * 8), (1020, [1.0, 2.0]), (1021, [2.0, 1.0]), (1040, [3e30] * 3)]
    return spark.createDataFrame([(*row, "old", "old", None) for row in rows], VECTOR)


def test_search_matches_all_products(vectors, monkeypatch):
    usable = {}
    for row in vectors.collect():
        v = row.embedding
        if row.vec_id is not None and v and any(v) and all(x is not None and np.isfinite(x) for x in v):
            usable[row.vec_id] = min(v, usable.get(row.vec_id, v))
    expected = set()
    for query, v in usable.items():
        if query % 20 == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w)), name) for name, w in usable.items() if name != query and len(w) == len(v))
            expected |= {(query, rank + 1, name, -score) for rank, (score, name) in enumerate(found[:6])}
    asked = F.col("vec_id") % 20 == 0
    assert {tuple(r) for r in nearest_vectors.nearest_vectors(vectors, asked, 6).collect()} == expected
    # Many small groups, strips, blocks and tiles give the same.
    for name, value in {"GROUP_QUERIES": 3, "STRIP_CANDIDATES": 90, "BLOCK": 100, "TILE": 40, "EXACT": 64}.items():
        monkeypatch.setattr(nearest_vectors, name, value)
    assert {tuple(r) for r in nearest_vectors.nearest_vectors(vectors, asked, 6).collect()} == expected
    assert nearest_vectors.nearest_vectors(vectors.where("false"), asked).count() == 0


def test_error_bounds_hold():
    draw = np.random.default_rng(1)
    a, b = (nearest_vectors.Block(np.arange(50), draw.normal(size=(50, 2000)) * 10.0 ** draw.integers(-9, 9, (50, 1))) for _ in range(2))
    tile, bounds = nearest_vectors.products(a, b)
    assert (abs(tile - a.vectors @ b.vectors.T) <= bounds).all()


def test_clusters_match_plain_rounds(vectors):
    rows = [(r.vec_id, [int(np.floor(1024 * x)) for x in r.embedding]) for r in vectors.where("size(embedding) = 8").collect() if all(x is not None and np.isfinite(x) for x in r.embedding)]
    centroids = [v for _, v in sorted(rows, key=lambda r: (sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        members = [[v for _, v in rows if nearest(v)[1] == k] for k in range(8)]
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = vector_clusters.cluster_vectors(vectors, dimensions=8)
    assert found.centroids == centroids
    got = [(r.vec_id, r.scaled, r.distance, r.cluster) for r in found.vectors.collect()]
    assert sorted(got, key=repr) == sorted(((name, v, *nearest(v)) for name, v in rows), key=repr)
    assert vector_clusters.cluster_vectors(vectors.where("false")).vectors.count() == 0
    few = vector_clusters.cluster_vectors(vectors.where("vec_id < 2 and vec_id >= 0"), dimensions=8)
    assert {r.distance for r in few.vectors.collect()} == {0}


def test_embedding_clusters_as_returned(spark, small_tables):
    got = jobs.cluster_embeddings(spark, small_tables).toPandas()
    assert (got.groupby("cluster").distance.sum() == got.groupby("cluster").cluster_inertia.first()).all()
    assert set(got.inertia) == {got.distance.sum()} and got.groupby("centroid_sha256").cluster.nunique().eq(1).all()


def test_texts_are_measured_like_plain_python(spark):
    draw = random.Random(5)
    pieces = ["a", "A", "aB", "É", "é$", "日本語", " ", "\t", "\n\r", "\x0b", "\x0c", " ", "longer-than-eight", "longer-than-nine!", "x" * 40, "x" * 41, "#"]
    texts = [None, "", " ", "a" * 100_000, "".join(draw.choice(pieces) for _ in range(50_000))]
    texts += ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, Words string")
    for row in filter_audit.measure_texts(docs, ["id"]).collect():
        text = texts[row.id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected = len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)), len(text)
        assert tuple(row)[1:] == expected


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "mix", lambda values: values & np.uint64(1))
    data = np.frombuffer(b"ab cd ab ef ab-and-more ab-and-mere ab-and-more", np.uint8)
    start = np.array([0, 3, 6, 9, 12, 24, 36])
    end = np.array([2, 5, 8, 11, 23, 35, 47])
    owner = np.array([0, 0, 0, 1, 1, 1, 1])
    assert filter_audit.distinct_spans(data, start, end, owner).sum() == 5


def test_audit_matches_filters_applied_in_turn(spark):
    """Invented documents: copies across languages, repeated rows and ids, and null ids, texts and labels."""
    draw = random.Random(2)
    texts = [None, "", "a b c", "SHOUT " * 120, " ".join(f"w{i}" for i in range(150)), " ".join(f"w{i}" for i in range(120)) + " 5%", "x " * 200, "A" * 30 + " $"]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", ""])) for i in range(60)]
    labels = [(i, draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 60, 2)] + [(99, 1, 1), (None, 1, 1), (2, None, None)]
    docs = spark.createDataFrame([(*row, "old") for row in [*rows, rows[5], (None, "a b c", "en")]], "doc_id int, text string, part string, failed string")
    got = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id int, quality int, toxic int")).collect()
    marks = {i: (q, t) for i, q, t in labels[:-2]}
    seen, fails = set(), []
    for name, text, part in sorted([*rows, rows[5], (100, "a b c", "en")]):
        text = text or ""
        words = text.split()
        rules = len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), text in seen
        seen.add(text)
        fails.append((part, {f for f, rule in zip("ABCDE", rules) if rule}, *marks.get(name, (0, 0))))
    expected, removals = {}, {}
    for part in ("en", "de", ""):
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            of_part = list(left)
            for step, own in enumerate(order):
                out = [f for f in left if own in f[1]]
                left = [f for f in left if own not in f[1]]
                failing = [f for f in of_part if own in f[1]]
                removals[part, own] = removals.get((part, own), 0) + len(out)
                expected[part, "".join(order), step + 1] = len(left), len(out), len(failing) - len(out), sum(f[1] == {own} for f in failing), sum(f[2] for f in out), sum(f[3] for f in out)
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in got} == expected
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in got)
