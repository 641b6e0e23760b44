"""Grouping rows by how their counts are spread, with weighted k-means.

The rows stay distributed.  Only group totals and a bounded sample for the starting points reach the driver.
Totals are whole numbers, so they do not depend on the order in which tasks finish, and a rerun gives
the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows from which the starting points are drawn.
START_SAMPLE = 2000


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def _squared_distances(shares: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((shares - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def _starts(counts: np.ndarray, groups: int, runs: int) -> np.ndarray:
    """Starting centres of each run: rows far from those drawn before are likelier, and so are heavy ones."""
    rng, shares, weight = np.random.default_rng(0), _shares(counts), counts.sum(axis=1)
    starts = np.empty((runs, groups, counts.shape[1]))
    for run in starts:
        chance = weight.astype(float)
        for g in range(groups):
            if chance.sum() == 0:  # fewer different rows than groups
                chance = weight.astype(float)
            run[g] = shares[rng.choice(len(shares), p=chance / chance.sum())]
            chance = weight * _squared_distances(shares, run[: g + 1]).min(axis=1)
    return starts


def _group_totals(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The counts of each group's rows together, for several sets of centres at once."""
    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(centres.shape, dtype=np.int64)
        for batch in batches:
            counts = np.stack(batch["counts"])
            shares = _shares(counts)
            for run, run_centres in zip(found, centres):
                np.add.at(run, _squared_distances(shares, run_centres).argmin(axis=1), counts)
        place = np.flatnonzero(found)
        yield pd.DataFrame({"place": place, "total": found.ravel()[place]})

    summed = np.zeros(centres.size, dtype=np.int64)
    for place, total in rows.select("counts").mapInPandas(totals, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        summed[place] = total
    return summed.reshape(centres.shape)


def _assigned(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """``key``, ``total``, ``group_id`` and ``distance`` of each row's nearest centre."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.stack(batch["counts"])
            squared = _squared_distances(_shares(counts), centres)
            yield pd.DataFrame({"key": batch["key"], "total": counts.sum(axis=1), "group_id": squared.argmin(axis=1),
                                "distance": np.sqrt(squared.min(axis=1))})
    return rows.mapInPandas(assign, "key string, total long, group_id int, distance double")


def _moved(rows: DataFrame, centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The centres of one run moved to their groups' shares; one empty group gets the row that fits worst."""
    size = totals.sum(axis=1)
    moved = np.where(size[:, None] > 0, totals / np.maximum(size, 1)[:, None], centres)
    if (size == 0).any():
        worst = _assigned(rows, moved[size > 0]).where("distance > 0").orderBy(F.desc("distance"), "key").first()
        if worst is not None:
            counts = rows.where(F.col("key") == worst["key"]).select("counts").first()[0]
            moved[np.flatnonzero(size == 0)[0]] = np.array(counts) / sum(counts)
    return moved


def groups_by_shares(rows: DataFrame, groups: int, runs: int = 20, rounds: int = 30) -> DataFrame:
    """Put rows whose ``counts`` are spread alike into one of ``groups`` groups.

    ``rows`` has ``key``, a unique text, and ``counts``, an array of whole numbers of one length and with a sum above
    0.  A row counts by that sum.  ``runs`` starts are followed for up to ``rounds`` rounds, all in the same jobs; the
    tightest goes on until no row changes its group.  Returns ``key``, ``total``, ``group_id`` and
    ``distance``, the Euclidean distance between the row's shares and those of its group as a whole.
    """
    rows = rows.select("key", "counts").checkpoint()
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(START_SAMPLE).select("counts").collect()
    if not sample:
        return _assigned(rows, np.zeros((groups, 1)))
    centres = _starts(np.array([counts for counts, in sample]), groups, runs)
    for _ in range(rounds):
        totals = _group_totals(rows, centres)
        size = totals.sum(axis=2, keepdims=True)
        moved = np.where(size > 0, totals / np.maximum(size, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    # The squared distances sum up to a constant less this, so the greatest value marks the tightest run.
    tightness = (totals.astype(float) ** 2 / np.maximum(size, 1)).sum(axis=(1, 2))
    best = centres[int(tightness.argmax())]
    while True:
        moved = _moved(rows, best, _group_totals(rows, best[None])[0])
        if np.allclose(moved, best, rtol=0, atol=1e-15):
            return _assigned(rows, best)
        best = moved
