"""Exact k-nearest-neighbour classification with an index of balls.

Up to ``MAX_BALLS`` train rows, drawn by a hash, are centres; every train row belongs to
the nearest one, and a ball's radius reaches its farthest row.  A query is first compared
with the rows of its own ball.  The k-th distance found there rules out every ball whose
surface lies farther away.  It also rules out those beyond the plane halfway between both
centres, as no row is on the far side of its own; balls overlap, but these cells don't.
Only the others are searched as well.

Queries with the same home ball travel together, in chunks of at most about
``block_rows``, and balls with more rows are dealt to several blocks.  Each chunk and
block that must meet are one task's group, which keeps k candidates per query: no pair of
query and train row is ever a row of a table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BALLS = 4096
CELL = ["_home", "_chunk", "_ball", "_block"]


def _squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances between the rows of ``a`` and ``b``, and for each row of ``a`` a bound of their rounding error."""
    aa, bb = (a * a).sum(axis=1), (b * b).sum(axis=1)
    error = 4e-16 * (a.shape[1] + 4) * (aa + bb.max(initial=0.0))
    return aa[:, None] + bb[None, :] - 2.0 * (a @ b.T), error


def _kinds(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def place_in_balls(rows: DataFrame, features: list[str], centres: np.ndarray) -> DataFrame:
    """Add ``_home``, the number of the nearest centre, and ``_away``, the distance to it."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[features].to_numpy(np.float64)
            near = [_squares(x[s : s + 1024], centres)[0].argmin(axis=1) for s in range(0, len(x), 1024)]
            home = np.concatenate(near) if near else np.empty(0, np.int64)
            yield batch.assign(_home=home, _away=np.sqrt(((x - centres[home]) ** 2).sum(axis=1)))

    return rows.mapInPandas(place, _kinds(rows) + ", _home long, _away double")


def balls_within(queries: DataFrame, features: list[str], centres: np.ndarray, radius: np.ndarray) -> DataFrame:
    """Add ``_others``: the balls, home aside, that may hold a row within ``_limit`` of the query; a radius below 0 marks an empty ball."""
    norms = (centres * centres).sum(axis=1)
    # Rounding may have put a row into a ball whose centre is only almost the nearest.
    unsure = 8e-16 * (centres.shape[1] + 4) * ((np.sqrt(norms) + np.maximum(radius, 0.0)) ** 2 + norms.max())

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, home = batch[features].to_numpy(np.float64), batch["_home"].to_numpy()
            limit = batch["_limit"].to_numpy(np.float64) * (1 + 1e-12)
            others = []
            for s in range(0, len(x), 1024):
                square, error = _squares(x[s : s + 1024], centres)
                at = home[s : s + 1024]
                gap = np.sqrt(np.maximum(square - error[:, None], 0.0)) - radius * (1 + 1e-12)
                near = (gap <= limit[s : s + 1024, None]) & (radius >= 0)
                # Twice the distance to the plane between both centres, times the distance of these.
                beyond = square - square[np.arange(len(at)), at][:, None] - 2 * error[:, None] - unsure
                apart, inexact = _squares(centres[at], centres)
                with np.errstate(invalid="ignore"):  # no limit and no distance: not ruled out
                    near &= ~(beyond > 2 * limit[s : s + 1024, None] * np.sqrt(np.maximum(apart + inexact[:, None], 0.0)))
                near[np.arange(len(near)), at] = False
                others += [np.flatnonzero(row) for row in near]
            yield batch.assign(_others=pd.Series(others, index=batch.index, dtype=object))

    return queries.mapInPandas(choose, _kinds(queries) + ", _others array<long>")


def _search(asks: DataFrame, blocks: DataFrame, sizes: DataFrame, features: list[str], k: int) -> DataFrame:
    """(qid, nid, dist, nlabel): the k nearest rows in each block of ball ``_ball`` for every row of ``asks``."""

    def nearest(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        xq, xt = q[features].to_numpy(np.float64), t[features].to_numpy(np.float64)
        qid, nid, label = q["qid"].to_numpy(), t["nid"].to_numpy(), t["nlabel"].to_numpy()
        found = []
        for s in range(0, len(q) if len(t) else 0, 256):
            square, error = _squares(xq[s : s + 256], xt)
            last = min(k, len(t)) - 1
            cut = np.partition(square, last, axis=1)[:, last] + 2 * error
            for r, row in enumerate(square):
                near = np.flatnonzero(row <= cut[r])  # all that could be among the k best, ties included
                exact = np.sqrt(((xt[near] - xq[s + r]) ** 2).sum(axis=1))
                best = np.lexsort((nid[near], exact))[:k]
                found.append((np.full(len(best), qid[s + r]), nid[near[best]], exact[best], label[near[best]]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
        return pd.DataFrame(dict(zip(("qid", "nid", "dist", "nlabel"), columns)))

    # New columns of the same names: both sides of the cogroup come from ``asks``.
    pairs = asks.select(*(F.col(c).alias(c) for c in ("_home", "_chunk", "_ball"))).distinct()
    asked = asks.join(F.broadcast(sizes), "_ball").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cells = asked.select(*CELL, "qid", *features).groupBy(*CELL)
    return cells.cogroup(blocks.join(pairs, "_ball").groupBy(*CELL)).applyInPandas(nearest, "qid long, nid long, dist double, nlabel double")


def nearest_neighbours(
    train: DataFrame, queries: DataFrame, features: list[str], key: str, label: str, k: int = 4, block_rows: int = 20000
) -> DataFrame:
    """(qid, nid, dist, nlabel, rank): query key, neighbour key, distance, neighbour
    label and rank for the k nearest train rows of every query by Euclidean distance,
    ties by smaller neighbour key."""
    spark = train.sparkSession
    x = [F.col(f).cast("double").alias(f) for f in features]
    n_balls = min(MAX_BALLS, max(1, math.ceil(train.count() / block_rows)))
    drawn = train.select(key, *x).orderBy(F.xxhash64(F.lit(1), F.col(key)), key).limit(n_balls).collect()
    centres = np.array([[r[f] for f in features] for r in drawn] or [[0.0] * len(features)])

    rows = train.select(F.col(key).alias("nid"), F.col(label).cast("double").alias("nlabel"), *x)
    rows = written_once(place_in_balls(rows, features, centres), "neighbour-balls")
    radius, blocks_in = np.full(len(centres), -1.0), []
    for r in rows.groupBy("_home").agg(F.max("_away").alias("radius"), F.count("*").alias("n")).collect():  # a row per ball
        radius[r["_home"]] = r["radius"]
        blocks_in.append((r["_home"], math.ceil(r["n"] / block_rows)))
    sizes = spark.createDataFrame(blocks_in, "_ball long, _blocks int")
    blocks = rows.withColumnRenamed("_home", "_ball").join(F.broadcast(sizes), "_ball").select(
        "_ball", F.pmod(F.xxhash64("nid"), F.col("_blocks")).cast("int").alias("_block"), "nid", "nlabel", *features)

    asks = written_once(place_in_balls(queries.select(F.col(key).alias("qid"), *x), features, centres), "neighbour-queries")
    chunks = asks.groupBy("_home").agg(F.ceil(F.count("*") / block_rows).alias("_chunks"))  # a row per ball
    asks = asks.join(F.broadcast(chunks), "_home").select(
        "qid", *features, "_home", F.pmod(F.xxhash64("qid"), F.col("_chunks")).alias("_chunk"))
    best = Window.partitionBy("qid").orderBy("dist", "nid")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    at_home = ranked(_search(asks.withColumn("_ball", F.col("_home")), blocks, sizes, features, k))
    if len(centres) == 1:
        return at_home
    at_home = written_once(at_home, "neighbours-at-home")
    limits = at_home.where(F.col("rank") == k).select("qid", F.col("dist").alias("_limit"))
    limited = asks.join(limits, "qid", "left").fillna(math.inf, ["_limit"])  # too few rows at home: look everywhere
    further = balls_within(limited, features, centres, radius).withColumn("_ball", F.explode("_others"))
    further = written_once(further.select("qid", *features, "_home", "_chunk", "_ball"), "neighbour-visits")
    return ranked(at_home.drop("rank").union(_search(further, blocks, sizes, features, k)))


def knn_vote(neighbours: DataFrame) -> DataFrame:
    """Majority class of each query's neighbours; a tied vote goes to 0."""
    return neighbours.groupBy("qid").agg(
        F.when(F.sum("nlabel") * F.lit(2) > F.count(F.lit(1)), F.lit(1.0)).otherwise(F.lit(0.0)).alias("predicted")
    )
