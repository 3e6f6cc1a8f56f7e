"""Preparation of a raw labelled table: string ranks, rescaled features, 0/1 label.

Plan (two scans of the raw table, one join per string feature, one projection):

1. Dictionaries of all string features in one unpivoted aggregation, ranked without
   gathering a large dictionary into one task (:mod:`cellweights.operators.indexing`).
2. Extrema of the numeric features in one global aggregation; a string feature's
   extrema are ``0`` and ``entries - 1`` of its dictionary, so they need no pass.
3. Each string feature joined to its dictionary: broadcast when small, shuffle join
   for a near-unique column.
4. One projection rescales every feature and maps the label to 0/1.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.functions.rows import quoted
from cellweights.operators.columns import (
    NEGATIVE_LABEL,
    binary_class,
    feature_columns,
    numeric_features,
    string_features,
)
from cellweights.operators.indexing import apply_dictionaries, ranked_dictionaries
from cellweights.operators.scaling import column_extrema, rescale


@dataclass(frozen=True)
class Preparation:
    """What a table teaches about its features: string ranks and every feature's extrema."""

    features: list[str]
    strings: list[str]
    dictionaries: DataFrame | None
    sizes: dict[str, tuple[int, int]]
    extrema: dict[str, tuple[float | None, float | None]]


def fit_preparation(df: DataFrame, features: Sequence[str], string_order: str = "desc") -> Preparation:
    """Dictionaries of the string columns among ``features`` and the extrema of all of them."""
    strings, numerics = string_features(df, features), numeric_features(df, features)
    dictionaries, sizes = None, {}
    with ThreadPoolExecutor(max_workers=2) as pool:
        # Independent jobs: submitted together, they share the cluster instead of queueing.
        extrema_job = pool.submit(column_extrema, df, numerics)
        dictionary_job = pool.submit(ranked_dictionaries, df, strings, string_order) if strings else None
        extrema = extrema_job.result()
        if dictionary_job is not None:
            dictionaries, sizes = dictionary_job.result()
    for c in strings:
        entries = sizes.get(c, (0, 0))[0]
        extrema[c] = (0.0, float(entries - 1)) if entries > 0 else (None, None)
    return Preparation(list(features), strings, dictionaries, sizes, extrema)


def apply_preparation(
    df: DataFrame, fitted: Preparation, label: str = "class", ids: Sequence[str] = (),
    negative: str = NEGATIVE_LABEL, scaling: str = "minmax",
) -> DataFrame:
    """``ids…, features…, label`` of ``df`` with the ranks and extrema in ``fitted``.

    A string without a rank becomes NULL; numbers outside the extrema fall outside [0, 1].
    """
    indexed = apply_dictionaries(df, fitted.dictionaries, fitted.strings, fitted.sizes) if fitted.strings else df
    return rescale(indexed, fitted.features, fitted.extrema, scaling).select(
        *map(quoted, ids),
        *[F.col(quoted(c)).cast("double").alias(c) for c in fitted.features],
        binary_class(F.col(quoted(label)), negative).alias(label),
    )


def prepare_table(
    df: DataFrame,
    label: str = "class",
    ids: Sequence[str] = (),
    negative: str = NEGATIVE_LABEL,
    scaling: str = "minmax",
    string_order: str = "desc",
) -> DataFrame:
    """``ids…, features…, label``: features as rescaled doubles, label as 0/1 int.

    ``scaling`` is ``"minmax"`` (to [0, 1], constant column 0.0) or ``"offset"`` (the
    as-written formula ``x - min/max - min``, kept for parity with earlier runs; NULL where
    ``max = 0``).
    """
    fitted = fit_preparation(df, feature_columns(df, label, ids), string_order)
    return apply_preparation(df, fitted, label, ids, negative, scaling)
