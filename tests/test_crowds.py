"""Crowded places and touching groups against all pairs, on places made up for the test."""

from __future__ import annotations

import numpy as np

from hotgrid.operators import crowds


def apart(a, b):
    dx, dy = (a[:, None, i] - b[:, i] for i in (0, 1))
    return np.sqrt(dx * dx + dy * dy)


def test_crowded_places_equal_all_pairs():
    draw = np.random.default_rng(4)
    spots = np.concatenate([draw.normal((-73.98, 40.75), spread, (700, 2)) for spread in (0.0003, 0.0008, 0.002)]).round(6)
    places = np.unique(spots, axis=0)
    m, asked = draw.integers(1, 9, len(places)), draw.random(len(places)) < 0.7
    near = (apart(places, places) <= 0.001) @ m
    for wanted in (1, *np.quantile(near, (0.2, 0.5, 0.9)).astype(int), int(near.max()), int(near.max()) + 1):
        found = crowds.crowded(*places.T, m, asked, 0.001, wanted)
        assert sorted(found) == np.flatnonzero(asked & (near >= wanted)).tolist()


def test_touching_groups_equal_all_pairs(monkeypatch):
    monkeypatch.setattr(crowds, "PAIRS", 20)
    draw = np.random.default_rng(5)
    for _ in range(40):
        a, b = (np.unique(draw.uniform((left, 0), (left + 0.7, 0.7), (60, 2)), axis=0) for left in (0, 1.4))
        least = apart(a, b).min()
        assert crowds.touching(a, b, least) and not crowds.touching(a, b, np.nextafter(least, 0))
