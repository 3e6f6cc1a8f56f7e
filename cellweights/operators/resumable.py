"""A long weight search that survives being stopped.

The search state of every cell (weight, res, bounds and its generator state ``x``) is
written as a Parquet table every ``every`` steps, under ``state_dir/step-<n>/``.  A run
first looks for the furthest completed state table and continues from there; since the
generator state is saved with the cell, the continued run produces the same doubles as
an uninterrupted one, whatever the stop point or partitioning.

Each write goes to its own attempt folder and counts only once Spark's committer has
marked it complete (``_SUCCESS``), so a write cut short by a stop is never read.  Saved
tables also cut the lineage of the search, so a lost executor recomputes at most
``every`` steps.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellweights.operators.search import advance_states
from cellweights.sources.folders import complete_attempt, subfolders


def step_dir(state_dir: str, step: int) -> str:
    return f"{state_dir.rstrip('/')}/step-{step:07d}"


def saved_steps(spark: SparkSession, state_dir: str) -> list[int]:
    """Steps whose state table is complete, ascending."""
    steps = []
    for name in subfolders(spark, state_dir):
        if name.startswith("step-") and complete_attempt(spark, f"{state_dir.rstrip('/')}/{name}"):
            steps.append(int(name[len("step-"):]))
    return sorted(steps)


def _save(spark: SparkSession, df: DataFrame, state_dir: str, step: int) -> DataFrame:
    path = f"{step_dir(state_dir, step)}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Search:
    """What a restarted search must know beside its cells."""

    cut: float
    features: list[str]


def save_search(spark: SparkSession, start: DataFrame, cut: float, features: list[str], state_dir: str) -> Search:
    """Save the cells ``start`` as step 0 in ``state_dir``, then what :func:`load_search` returns."""
    if not saved_steps(spark, state_dir):
        _save(spark, start, state_dir, 0)
    described = spark.createDataFrame([(cut, features)], "cut double, features array<string>")
    described.write.parquet(f"{state_dir.rstrip('/')}/search/attempt-{uuid.uuid4().hex[:12]}")
    return Search(cut, features)


def load_search(spark: SparkSession, state_dir: str) -> Search | None:
    """The search saved in ``state_dir``, None if there is none or its saving was cut short."""
    path = complete_attempt(spark, f"{state_dir.rstrip('/')}/search")
    return Search(**spark.read.parquet(path).first().asDict()) if path else None


def resumable_search(
    spark: SparkSession, start: DataFrame | None, cut: float, iterations: int, mode: str, state_dir: str,
    every: int = 100, stop_after: int | None = None,
) -> DataFrame:
    """Run ``iterations`` steps from ``start``, saving state every ``every`` steps.

    ``start`` is needed only if ``state_dir`` has no saved step yet.  ``stop_after`` stops the run (returning the last saved state) once that many steps
    are saved, which lets a test stop a run at a chosen point.
    """
    if every < 1:
        raise ValueError("every must be at least 1")
    done = [s for s in saved_steps(spark, state_dir) if s <= iterations]
    if done:
        step = done[-1]
        state = spark.read.parquet(complete_attempt(spark, step_dir(state_dir, step)))
    else:
        step = 0
        state = _save(spark, start, state_dir, 0)
    while step < iterations:
        if stop_after is not None and step >= stop_after:
            return state
        n = min(every, iterations - step)
        state = _save(spark, advance_states(state, cut, n, mode), state_dir, step + n)
        step += n
    return state
