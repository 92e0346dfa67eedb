"""How much of a study's outcome single parameters and pairs of them explain.

A forest is fitted to the trials.  Its trees cut the space of parameters into
boxes of constant prediction, so the mean prediction at any value of one or
two parameters, over all values of the others, is an exact sum over boxes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.functions.columns import decimal_text_to_double
from hestia.operators.tree_search import BINS, Candidate, Tree, grow
from hestia.session import ship_package

TREES = 32
BLOCK_TRIALS = 500  # trials that one forest is fitted to
TASKS = 128  # tasks that share the blocks
LOG_SCALE = ("alpha", "learning_rate")


def as_numbers(texts: pd.Series, name: str) -> pd.Series | None:
    """The parameter's values as numbers, in log scale where that is its usual one; null if any is text."""
    numbers = pd.to_numeric(texts, errors="coerce").astype(float)
    if not np.isfinite(numbers[texts.notna()]).all():
        return None
    return np.log(numbers) if name in LOG_SCALE and (numbers[texts.notna()] > 0).all() else numbers


def levels(texts: pd.Series, name: str) -> tuple[np.ndarray, int]:
    """A level number for every value, and how many levels there are.

    Few distinct values are a level each, many numbers fall into ranges of
    equal width.  A missing value is a level of its own.
    """
    numbers = as_numbers(texts, name)
    values = texts if numbers is None else numbers
    codes, seen = pd.factorize(values, sort=True)  # -1 where missing
    room = BINS - 1
    if len(seen) > room and numbers is not None:
        low, high = numbers.min(), numbers.max()
        codes = np.where(codes < 0, -1, np.minimum((numbers.fillna(low) - low) / (high - low) * room, room - 1).astype(int))
    elif len(seen) > room:
        codes = np.where(codes < 0, -1, codes * room // len(seen))
    codes = codes - codes.min()
    return codes, int(codes.max()) + 1


def leaf_boxes(tree: Tree, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last level of every parameter in each leaf, and the leaf's value."""
    low = np.zeros((len(tree.child), len(sizes)), dtype=np.int8)  # there are at most 64 levels
    high = np.tile((sizes - 1).astype(np.int8), (len(tree.child), 1))
    for i in np.flatnonzero(tree.child):
        left, f = tree.child[i], tree.feature[i]
        low[left:left + 2], high[left:left + 2] = low[i], high[i]
        high[left, f], low[left + 1, f] = tree.cut[i], tree.cut[i] + 1
    leaf = tree.child == 0
    return low[leaf], high[leaf], tree.value[leaf]


def variance_shares(codes: np.ndarray, sizes: np.ndarray, y: np.ndarray, seed: int = 42) -> dict[tuple[int, ...], float]:
    """Share of the forest's variance per parameter ``(i,)`` and pair ``(i, j)``, every level being equally likely."""
    k = len(sizes)
    subsets = [(i,) for i in range(k)] + list(combinations(range(k), 2))
    if not len(y) or y.std() <= 1e-12 * max(1.0, np.abs(y).max()):
        return dict.fromkeys(subsets, 0.0)
    y, rng = (y - y.mean()) / y.std(), np.random.default_rng(seed)
    boxes = []
    for _ in range(TREES):
        rows = rng.integers(0, len(y), len(y))
        boxes.append(leaf_boxes(grow(codes[rows], y[rows], Candidate("random_forest", k, leaf=2), rng), sizes))
    low, high, value = map(np.concatenate, zip(*boxes))
    value = value / TREES
    part = (high - low + 1) / sizes
    mean = float(value @ part.prod(axis=1))
    variance, start, edges = -mean ** 2, 0, list(zip(np.ascontiguousarray(low.T), np.ascontiguousarray(high.T)))
    for first, last, own in boxes:  # one tree at a time against itself and, for both orders at once, those after it
        cells = np.ones((len(own), len(value) - start))
        for i, (lowest, highest) in enumerate(edges):
            shared = np.minimum(last[:, [i]], highest[start:]) - np.maximum(first[:, [i]], lowest[start:]) + 1
            cells *= np.maximum(shared, 0) / sizes[i]
        found = own / TREES @ cells * value[start:]
        variance += float(found[:len(own)].sum() + 2 * found[len(own):].sum())
        start += len(own)
    if variance <= 1e-12:
        return dict.fromkeys(subsets, 0.0)
    inside = [(low[:, [i]] <= np.arange(sizes[i])) & (np.arange(sizes[i]) <= high[:, [i]]) for i in range(k)]
    others = lambda used: value * np.delete(part, used, axis=1).prod(axis=1)
    alone = [others([i]) @ inside[i] - mean for i in range(k)]
    shares = {(i,): float((alone[i] ** 2).mean() / variance) for i in range(k)}
    for i, j in combinations(range(k), 2):
        both = (inside[i] * others([i, j])[:, None]).T @ inside[j] - mean
        shares[i, j] = float(((both - alone[i][:, None] - alone[j]) ** 2).mean() / variance)
    return shares


def trial_shares(trials: DataFrame, block_trials: int = BLOCK_TRIALS) -> DataFrame:
    """Importance of parameters and pairs per study, for the value and for each parameter that is always a number.

    ``trials`` has study, trial, value and params.  Large studies are cut into
    blocks at random, and the shares are averaged over their trials.
    """
    ship_package(trials.sparkSession)
    given = trials.select("study", F.explode("params").alias("p")).groupBy("study", "p.key") \
        .agg(F.count(decimal_text_to_double(F.col("p.value"))).alias("numbers"))
    studies = trials.groupBy("study").agg(F.count(F.lit(1)).alias("trials"))
    always = given.join(studies, "study").where("numbers = trials").groupBy("study").agg(F.collect_set("key").alias("numeric"))
    block = F.pmod(F.xxhash64("trial"), F.ceil(F.col("trials") / block_trials)).alias("block")
    rows = trials.join(studies, "study").join(always, "study", "left").select(
        "study", block, "trial", "value", "trials", "numeric", F.col("params.key").alias("names"), F.col("params.value").alias("texts"))

    def explain(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trial").reset_index(drop=True)
        numeric = rows["numeric"][0]
        table = pd.DataFrame([dict(zip(n, t)) for n, t in zip(rows["names"], rows["texts"])], index=rows.index)
        table = table[sorted(table.columns)]
        coded = {name: levels(table[name], name) for name in table}
        targets = {"value": rows["value"]} | {name: as_numbers(table[name], name) for name in (() if numeric is None else sorted(numeric))}
        weight, found = len(rows) / rows["trials"][0], []
        for target, y in targets.items():
            names = [name for name in table if name != target or y is rows["value"]]
            if names and y is not None:
                codes, sizes = np.column_stack([coded[n][0] for n in names]), np.array([coded[n][1] for n in names])
                found += [(rows["study"][0], target, names[s[0]], names[s[1]] if len(s) > 1 else None, weight * share)
                          for s, share in variance_shares(codes, sizes, y.to_numpy(float)).items()]
        return pd.DataFrame(found, columns=["study", "target", "parameter", "other", "importance"])

    # A stated number of partitions keeps Spark from merging these small but costly ones.
    shares = rows.repartition(TASKS, "study", "block").groupBy("study", "block").applyInPandas(
        explain, "study string, target string, parameter string, other string, importance double")
    return shares.groupBy("study", "target", "parameter", "other").agg(F.sum("importance").alias("importance"))
