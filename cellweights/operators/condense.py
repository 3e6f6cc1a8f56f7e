"""Fast condensed nearest neighbour (FCNN) instance reduction.

Condensation keeps a subset ``S`` of labelled rows such that every row's nearest member
of ``S`` has its label (rows that share features with a member of the other label
excepted).  Start: for each label, the row nearest to that label's mean.  Each round:
every row outside ``S`` finds its nearest member; for each member ``p``, the
misclassified row nearest to ``p`` among those whose nearest member is ``p`` joins
``S``.  Rounds stop when none joins.

* :func:`condense_buckets` condenses every bucket of a table inside a task of its own.
  Buckets are bounded, so this is the variant for tables that grow.
* :func:`condense_table` condenses one table as a whole, in Spark rounds.  Rows lie in units of near
  rows (:mod:`cellweights.operators.boxes`).  Each round picks the joining rows by an aggregation keyed by
  member and joins them to the units where they can be the nearest member of some row: those whose box is
  no farther from them than the unit's worst nearest distance.  Members are only ever rows of Spark
  tables.  The row state is checkpointed every round, so a lost executor recomputes at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.operators.boxes import UNIT_ROWS, Units, in_units, squared_distance_to_boxes
from cellweights.operators.neighbours import (
    NO_ID,
    TILE_CELLS,
    column_values,
    filled_values,
    matrix,
    nearest_block,
    squared_distances,
)
from cellweights.session import checkpointed


def condense_rows(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The round in which each row joins the subset, -1 for rows that stay outside."""
    rounds = np.full(len(ids), -1, dtype=np.int32)
    nearest = np.full(len(ids), -1, dtype=np.int64)
    distance = np.full(len(ids), np.inf)
    starts = []
    for label in np.unique(labels):
        rows = np.nonzero(labels == label)[0]
        to_mean = squared_distances(x[rows], x[rows].mean(axis=0)[None, :])[:, 0]
        starts.append(rows[np.lexsort((ids[rows], to_mean))[0]])
    joining = np.array(starts, dtype=np.int64)
    step = 0
    while len(joining):
        rounds[joining] = step
        found, d = nearest_block(x, x[joining], ids[joining], distance)
        found = joining[found]
        better = (d < distance) | ((d == distance) & (ids[found] < ids[nearest]))
        nearest[better], distance[better] = found[better], d[better]
        wrong = np.nonzero((rounds < 0) & (nearest >= 0) & (labels[nearest] != labels))[0]
        wrong = wrong[np.lexsort((ids[wrong], distance[wrong], nearest[wrong]))]
        joining = wrong[np.unique(nearest[wrong], return_index=True)[1]]
        step += 1
    return rounds


def condense_buckets(rows: DataFrame) -> DataFrame:
    """``(vector_id, label, features, bucket, round)`` of the subset of every bucket.

    ``rows`` has ``vector_id``, ``label``, ``features`` (no NULLs) and ``bucket``.  A bucket
    is held by one task, so its size must be bounded.
    """

    def condense(bucket: pa.Table) -> pa.Table:
        rounds = condense_rows(column_values(bucket, "vector_id"), column_values(bucket, "label"), matrix(bucket, "features"))
        return bucket.append_column("round", pa.array(rounds)).filter(pa.array(rounds >= 0))

    return rows.select("vector_id", "label", "features", "bucket").groupBy("bucket").applyInArrow(
        condense, "vector_id bigint, label double, features array<double>, bucket int, round int"
    )


def squared_distance_to(features: str, point: F.Column) -> F.Column:
    """Squared distance of an array column to an array ``point``, summed in order."""
    return F.aggregate(
        F.zip_with(F.col(features), point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )


def start_rows(rows: DataFrame) -> DataFrame:
    """For each label, the row nearest to the mean of its rows (ties by smaller id)."""
    width = rows.agg(F.max(F.size("features"))).first()[0] or 0
    means = rows.groupBy("label").agg(
        F.array(*[F.avg(F.get(F.col("features"), F.lit(i))) for i in range(width)]).alias("mean")
    )
    scored = rows.join(F.broadcast(means), "label").withColumn("dist", squared_distance_to("features", F.col("mean")))
    best = scored.groupBy("label").agg(F.min(F.struct("dist", "vector_id", "features")).alias("b"))
    return best.select("b.vector_id", "label", "b.features")


def joining_rows(state: DataFrame) -> DataFrame:
    """For each member, the misclassified row nearest to it (ties by smaller id)."""
    wrong = state.where(F.col("round").isNull() & (F.col("nn_label") != F.col("label")))
    best = wrong.groupBy("nn_id").agg(F.min(F.struct("nn_dist", "vector_id", "label", "features")).alias("b"))
    return best.select("b.vector_id", "b.label", "b.features")


def condense_table(rows: DataFrame, unit_rows: int = UNIT_ROWS) -> DataFrame:
    """``rows`` with ``round`` (NULL outside the subset) and the nearest member's ``nn_label``.

    ``rows`` has ``vector_id``, ``label`` (a few values) and ``features`` of one width, without NULLs.
    """
    rows = rows.select("vector_id", "label", "features")
    units = in_units(rows, unit_rows)
    state = units.rows.selectExpr(
        "*", "CAST(NULL AS int) AS round", "CAST(NULL AS bigint) AS nn_id", "CAST(NULL AS double) AS nn_label", "CAST(NULL AS double) AS nn_dist"
    )
    joining, step, worst, wrong = start_rows(rows), 0, np.full(len(units.ids), np.inf), len(units.ids)
    misclassified = F.count_if(F.col("round").isNull() & (F.col("nn_label") != F.col("label"))).alias("wrong")
    while wrong:
        sent = _units_in_reach(joining, units, worst)
        both = state.withColumn("sent", F.lit(False)).unionByName(sent.withColumn("sent", F.lit(True)), allowMissingColumns=True)
        state = both.groupBy("unit").applyInArrow(_joined(step), state.schema).transform(checkpointed)
        wrong, joining, step = state.agg(misclassified).first()["wrong"], joining_rows(state), step + 1
        if step & (step - 1) == 0:
            # Nearest distances only ever shrink, so old ones stay valid bounds.
            found = state.groupBy("unit").agg(F.max("nn_dist").alias("worst")).orderBy("unit").collect()
            worst = np.array([row["worst"] for row in found])
    return state.select("vector_id", "label", "features", "round", "nn_label")


def _units_in_reach(members: DataFrame, units: Units, worst: np.ndarray) -> DataFrame:
    """``members`` once for every ``unit`` that may hold a row nearer to them than to its nearest member."""
    ids, low, high = units.ids, units.low, units.high

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = max(1, TILE_CELLS // len(ids))
        for part in (batch.slice(at, tile) for batch in batches for at in range(0, batch.num_rows, tile)):
            member, unit = np.nonzero(squared_distance_to_boxes(matrix(part, "features"), low, high) <= worst)
            sent = part.take(pa.array(member))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(ids[unit])], [*sent.schema.names, "unit"])

    return members.mapInArrow(send, "vector_id long, label double, features array<double>, unit long")


def _joined(step: int):
    """Group function: a unit's rows after the members ``sent`` to it have joined in round ``step``."""

    def update(both: pa.Table) -> pa.Table:
        rows, members = both.filter(pc.invert(both["sent"])).drop_columns("sent"), both.filter(both["sent"])
        if not rows.num_rows or not members.num_rows:
            return rows
        ids, labels = column_values(members, "vector_id"), column_values(members, "label")
        near, dist = filled_values(rows, "nn_id", NO_ID), filled_values(rows, "nn_dist", np.inf)
        found, d = nearest_block(matrix(rows, "features"), matrix(members, "features"), ids, dist)
        better = (d < dist) | ((d == dist) & (ids[found] < near))
        rounds = filled_values(rows, "round", -1)
        rounds = np.where(np.isin(column_values(rows, "vector_id"), ids), np.int32(step), rounds)
        new = {
            "nn_id": pa.array(np.where(better, ids[found], near)),
            "nn_label": pa.array(np.where(better, labels[found], filled_values(rows, "nn_label", np.nan))),
            "nn_dist": pa.array(np.where(better, d, dist)),
            "round": pa.array(rounds, mask=rounds < 0),
        }
        return pa.table([new.get(name, rows[name]) for name in rows.column_names], names=rows.column_names)

    return update
