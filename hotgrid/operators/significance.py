"""Tests of many scores at once."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.ranking import rank_all
from hotgrid.session import cut_lineage


def upper_tail(score: Column) -> Column:
    """Probability that a standard normal value is at least the score; null for null."""

    @F.pandas_udf("double")
    def tail(scores: pd.Series) -> pd.Series:
        return scores.map(lambda g: math.erfc(g / math.sqrt(2)) / 2, na_action="ignore")

    return tail(score)


def step_up(tests: DataFrame, p: str, total: int, false_finds: float, keys: Sequence[str]) -> DataFrame:
    """Rows whose p-value is small enough that only a given share of all rows returned is expected there by chance.

    The i-th smallest p of `total` tests qualifies if it is at most false_finds * i / total, and all rows up to the last
    one that qualifies are kept (Benjamini and Hochberg, 1995). Equal values are all in or all out; the keys order them.
    """
    ranked = cut_lineage(rank_all(tests, [F.col(p), *map(F.col, keys)], "place"))
    last = ranked.where(F.col(p) <= F.lit(false_finds) * F.col("place") / total).agg(F.max(p).alias("last"))
    return ranked.join(F.broadcast(last), F.col(p) <= F.col("last")).drop("place", "last")
