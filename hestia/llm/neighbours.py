"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample of vectors is cut into balanced
parts that keep neighbours together.  A small classifier learns which part a
vector's neighbours are in.  It files every vector under its most probable part,
and sends every query to the several most probable ones, where all
vectors are compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.llm.common import written
from hestia.session import ship_package
from hestia.sources.tables import read_table

SAMPLE = 8_192  # vectors in the neighbour graph
DEGREE = 10  # neighbours per vector in it
NEAREST = 20
TARGET = 0.98  # share of the sample's neighbours that the chosen number of parts must hold
HIDDEN = 128
BLOCK = 20_000  # vectors or queries of one part compared in one task


class Router(NamedTuple):
    """A network with one hidden layer, and how many parts a query visits."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.w1 + self.b1, 0) @ self.w2 + self.b2


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """For each vector the ``degree`` others with the largest inner product."""
    out = np.empty((len(vectors), degree), np.int64)
    for i in range(0, len(vectors), 1024):
        near = vectors[i:i + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        out[i:i + 1024] = np.argpartition(near, -degree, axis=1)[:, -degree:]
    return out


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few links between them.

    Starts from parts around random vectors; then every vector moves to the
    part that holds most of its neighbours, strongest wishes first, as long as there is room.
    """
    n, rng = len(vectors), np.random.default_rng(5)
    room = int(np.ceil(1.1 * n / parts))
    wish = vectors @ vectors[rng.choice(n, parts, replace=False)].T
    part = np.full(n, -1)
    for turn in range(rounds):
        if turn:
            wish = np.zeros((n, parts), np.float32)
            rows = np.repeat(np.arange(n), graph.shape[1])
            np.add.at(wish, (rows, part[graph.ravel()]), 1)
            np.add.at(wish, (graph.ravel(), part[rows]), 1)
            wish[np.arange(n), part] += 0.5
        left = np.full(parts, room)
        ranked = np.argsort(-wish, axis=1, kind="stable")
        for i in np.argsort(-wish.max(axis=1), kind="stable"):
            for p in ranked[i]:
                if left[p]:
                    part[i], left[p] = p, left[p] - 1
                    break
    return part


def train_router(vectors: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int, epochs: int = 30) -> Router:
    """Learn the parts of a vector's neighbours (Adam on the cross entropy), then choose the visits on the sample."""
    n, size = vectors.shape
    rng = np.random.default_rng(6)
    wanted = np.zeros((n, parts), np.float32)
    np.add.at(wanted, (np.repeat(np.arange(n), graph.shape[1]), part[graph.ravel()]), 1 / (graph.shape[1] + 1))
    wanted[np.arange(n), part] += 1 / (graph.shape[1] + 1)
    scale = 1 / max(float(np.sqrt((vectors**2).mean())), 1e-12)
    weights = [rng.normal(0, (2 / size) ** 0.5 * scale, (size, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, HIDDEN**-0.5, (HIDDEN, parts)), np.zeros(parts)]
    weights = [w.astype(np.float32) for w in weights]
    rates = [3e-3 * scale, 3e-3, 3e-3, 3e-3]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(n), max(1, n // 256)):
            x = vectors[rows]
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            out = hidden @ weights[2] + weights[3]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] -= rates[i] * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    router = Router(*weights, visits=parts)
    order = np.argsort(-router.scores(vectors), axis=1)
    place = np.argsort(order, axis=1)  # at which visit a query reaches each part
    near = neighbour_graph(vectors, min(2 * NEAREST, n - 1))
    reached = np.take_along_axis(place, order[near, 0], axis=1).ravel()
    enough = np.searchsorted(np.cumsum(np.bincount(reached, minlength=parts)) / len(reached), TARGET) + 1
    return router._replace(visits=int(min(parts, enough)))


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def as_matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def part_count(n: int) -> int:
    """Parts for ``n`` vectors: they grow with the square root, as far as the sample can describe them."""
    return int(min(max(4, round(n**0.5 / 4)), SAMPLE // 32))


def fit_router(vectors: DataFrame, n: int) -> Router | None:
    """Learn from a fixed random sample of at most ``SAMPLE`` vectors; None if there are too few to divide."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if rows.num_rows < 256:
        return None
    sample = as_matrix(rows.column("vector").combine_chunks()).astype(np.float32)
    parts = part_count(n)
    graph = neighbour_graph(sample, DEGREE)
    return train_router(sample, graph, balanced_parts(graph, sample, parts), parts)


def best_matches(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` vectors of a block with the largest inner product for each query, ties to the smaller id."""
    if not queries.num_rows or not vectors.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    ids, first = np.unique(vectors.column("vec_id").to_numpy(), return_index=True)
    rows = as_matrix(vectors.column("vector").combine_chunks()).astype(np.float64)[first]
    # Of equal vectors only the first k + 1 ids can be among the k best of a query.
    _, same = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(same.ravel(), kind="stable")
    group = same.ravel()[order]
    nth = np.arange(len(group)) - np.searchsorted(group, group)
    kept = np.sort(order[nth <= k])
    ids, rows = ids[kept], rows[kept]
    asked, one = np.unique(queries.column("query_id").to_numpy(), return_index=True)
    points = as_matrix(queries.column("point").combine_chunks()).astype(np.float64)[one]
    out = []
    for i in range(0, len(asked), 256):
        near = points[i:i + 256] @ rows.T
        near[asked[i:i + 256, None] == ids[None, :]] = -np.inf
        for query, point, row in zip(asked[i:i + 256], points[i:i + 256], near):
            last = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            # The product of matrices may round equal vectors differently; sum again in one fixed order.
            close = np.flatnonzero(row >= last - 1e-9 * max(1.0, abs(last))) if last > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (rows[close] * point).sum(axis=1)
            best = np.lexsort((ids[close], -exact))[:k]
            out.append((np.full(len(best), query), ids[close][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest other vectors found.

    ``vectors`` has ``vec_id, embedding``; ``queries`` tells which rows are queries.
    Every usable vector is indexed.  Null ids, and vectors that are null, zero, of unusual
    length or hold null or non-finite components, take no part.  Rows that repeat an id count
    once.  Parts with many vectors or queries, such as copies of one vector, are
    compared in blocks, so no task holds a whole part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"), queries.alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.filter(F.size("vector") == lengths["size"])
    router = spark.sparkContext.broadcast(fit_router(rows, lengths["count"]))  # its size does not depend on the table

    def file(batches):
        for batch in batches:
            points = as_matrix(batch.column("vector")).astype(np.float32)
            part = np.zeros(len(points), np.int32) if router.value is None else router.value.scores(points).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], [*batch.schema.names, "part"])

    kind = rows.schema["vector"].dataType.simpleString()
    filed = written(rows.mapInArrow(file, f"vec_id bigint, vector {kind}, asks boolean, part int"))
    sizes = np.zeros(1 if router.value is None else len(router.value.b2), np.int64)
    for r in filed.groupBy("part").agg(F.count_distinct("vec_id").alias("n")).collect():
        sizes[r["part"]] = r["n"]

    def ask(batches):
        for batch in batches:
            points = as_matrix(batch.column("point")).astype(np.float32)
            if router.value is None:
                visits = np.zeros((len(points), 1), np.int32)
            else:
                parts = np.argsort(-router.value.scores(points), axis=1).astype(np.int32)
                # Small parts may hold too few vectors: then the next ones are visited too.
                enough = (np.cumsum(sizes[parts], axis=1) <= k).sum(axis=1) + 1
                visits = [p[:n] for p, n in zip(parts, np.maximum(enough, router.value.visits))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(visits), pa.list_(pa.int32()))], [*batch.schema.names, "parts"])

    asked = filed.filter("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("point")).mapInArrow(
        ask, f"query_id bigint, point {kind}, parts array<int>").select("query_id", "point", F.explode("parts").alias("part"))
    # One row per part: into how many blocks its vectors and its queries are divided.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    grid = blocks(filed, "n_rows").join(blocks(asked, "n_asked"), "part")
    spread = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(grid, "part").select("query_id", "point", "part", spread("query_id", "n_asked").alias("a"), every("n_rows").alias("b"))
    right = filed.join(grid, "part").select(
        "vec_id", "vector", F.col("part").alias("part_"), spread("vec_id", "n_rows").alias("b_"), every("n_asked").alias("a_"))
    found = left.groupBy("part", "a", "b").cogroup(
        right.groupBy("part_", "a_", "b_")
    ).applyInArrow(lambda q, v: best_matches(q, v, k), "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # an id may have vectors in several parts
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = read_table(spark, folder, "embeddings")
    return nearest(table, F.col("vec_id") % 20 == 0)
