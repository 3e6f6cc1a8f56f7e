"""Approximate nearest neighbours through learned partitions.

A classifier fitted on a bounded sample (:mod:`routing`) places every vector in its most
probable part and sends a query to several probable parts, whose vectors are then ranked by
exact distance.  Parts and their queries are cut into blocks of bounded size, so a part that
holds many equal vectors becomes more tasks, not a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweights.llm.routing import Router, fit_router
from cellweights.operators.sampling import first_by_hash
from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows whose vector has only finite components, not all of them 0."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    sample_rows: int = 8192,
    part_rows: int = 2048,
    most_parts: int = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``is_query`` holds are searched for among all
    others.  ``score`` is the Euclidean distance in double precision; ties go to the smaller
    ``vec_id``.  Vectors that :func:`usable_vectors` leaves out, or whose length is not that of most of the
    sample, take no part.  The router learns from the first ``sample_rows`` vectors by a hash of
    their id; every vector is indexed.  Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    first = first_by_hash(rows, F.xxhash64("vec_id"), F.col("vec_id"), sample_rows).select("vector").toPandas()["vector"]
    lengths = np.array([len(v) for v in first], np.int64)
    dims = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    sample = np.array([v for v in first if len(v) == dims], float).reshape(-1, dims)
    rows = rows.where(F.size("vector") == dims)
    parts = int(min(max(1, -(-rows.count() // part_rows)), most_parts, max(1, len(sample) // 32)))
    router = fit_router(sample, parts, k) if len(sample) else Router(*[np.zeros((dims, 1))] * 6, probes=1)

    placed = write_and_reload(spark, _routed(rows, router, 1), new_work_path(spark, "vector-parts")).select(
        "vec_id", "vector", F.col("parts")[0].alias("part")
    )
    queries = _routed(placed.where(is_query), router, router.probes).select("vec_id", "vector", F.explode("parts").alias("part"))
    counts = {row["part"]: row["count"] for row in placed.groupBy("part").count().collect()}
    asked = {row["part"]: row["count"] for row in queries.groupBy("part").count().collect()}

    def blocks(sizes: dict[int, int]) -> Column:
        return F.array(*[F.lit(-(-sizes.get(p, 0) // block_rows)) for p in range(parts)])[F.col("part")]

    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))
    there = placed.withColumn("block", own(blocks(counts))).withColumn("asked", every(blocks(asked)))
    here = queries.withColumn("asked", own(blocks(asked))).withColumn("block", every(blocks(counts)))
    keys = ["part", "block", "asked"]
    found = (
        here.groupBy(*keys)
        .cogroup(there.groupBy(*keys))
        .applyInArrow(lambda asks, among: _ranked(asks, among, k), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _routed(rows: DataFrame, router: Router, n: int) -> DataFrame:
    """``rows`` with their ``n`` most probable ``parts``."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = router.parts(_matrix(batch.column(1)), n)
            offsets = pa.array(np.arange(len(parts) + 1) * parts.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(parts.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["vec_id", "vector", "parts"])

    return rows.select("vec_id", "vector").mapInArrow(route, "vec_id long, vector array<double>, parts array<int>")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ranked(asks: pa.Table, among: pa.Table, k: int, at_once: int = 64) -> pa.Table:
    """The ``k`` rows of ``among`` nearest to each of ``asks``, a row itself excepted."""
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if asks.num_rows and among.num_rows:
        among = among.sort_by("vec_id")
        ids, by_dim = among["vec_id"].to_numpy(), np.ascontiguousarray(_matrix(among["vector"]).T)
        asked, points = asks["vec_id"].to_numpy(), _matrix(asks["vector"])
        for at in range(0, len(asked), at_once):
            some = points[at : at + at_once]
            far = np.zeros((len(some), len(ids)))
            for j, values in enumerate(by_dim):
                far += (values - some[:, j : j + 1]) ** 2
            far = np.sqrt(far)
            far[ids == asked[at : at + at_once, None]] = np.inf
            for query, row in zip(asked[at : at + at_once], far, strict=True):
                bound = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                near = np.flatnonzero((row <= bound) & (row < np.inf))
                near = near[np.argsort(row[near], kind="stable")[:k]]
                found.append((np.full(len(near), query), ids[near], row[near]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
