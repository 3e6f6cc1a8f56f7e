"""Column selection and the 0/1 label.

A labelled table has a label column (``class`` by default), a few id columns that are
carried along untouched, and features: every other column, in table order.  String
features are categorical; every other type is numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEGATIVE_LABEL = "negative"


def feature_columns(df: DataFrame, label: str = "class", ids: Sequence[str] = ()) -> list[str]:
    """Every column but the label and the id columns, in table order."""
    skip = {label, *ids}
    return [c for c in df.columns if c not in skip]


def string_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """The features of string type, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in features if isinstance(types[c], T.StringType)]


def numeric_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """The features that are not strings, in the given order."""
    strings = set(string_features(df, features))
    return [c for c in features if c not in strings]


def binary_class(raw: Column, negative: str = NEGATIVE_LABEL) -> Column:
    """0 when the stored label equals ``negative`` exactly, else 1 (NULL included)."""
    return F.when(raw.cast("string") == F.lit(negative), F.lit(0)).otherwise(F.lit(1)).cast("int")


def binarize_labels(df: DataFrame, label: str = "class", negative: str = NEGATIVE_LABEL) -> DataFrame:
    """Replace the label in place by its 0/1 class."""
    return df.withColumn(label, binary_class(F.col(label), negative))


def feature_inventory(
    spark: SparkSession, df: DataFrame, label: str = "class", ids: Sequence[str] = ()
) -> DataFrame:
    """One row per feature: name, position, type name and kind (string or numeric)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [
        (c, i, types[c], "string" if types[c] == "string" else "numeric")
        for i, c in enumerate(feature_columns(df, label, ids))
    ]
    return spark.createDataFrame(
        rows, "feature string, feature_idx int, data_type string, kind string"
    )
