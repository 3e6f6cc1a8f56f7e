"""A saved preparation model: what a table taught about its features, ready to be merged with more.

The model is a folder of two Parquet tables.  ``statistics`` counts every value of the string features, and the
values of each numeric feature with their extrema; sums, minima and maxima of two such tables make the model of
both inputs.  ``files`` names the files merged so far, so that one that lands again is left out.  Nothing
is ever updated in place: merging writes a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.operators.columns import numeric_features, string_features
from cellweights.operators.indexing import ranked_counts, value_counts
from cellweights.operators.scaling import clean_double
from cellweights.plans.preparation import Preparation
from cellweights.sources.parquet import write_new_parquet

STATISTICS = "feature string, value string, n bigint, min double, max double"


def table_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, value, n, min, max``: a row for each value of a string feature, one for each numeric feature.

    ``n`` counts rows with that value, or with any; NULL and NaN are none.  Extrema are those of numbers.
    """
    strings, numerics = string_features(df, features), numeric_features(df, features)
    found = []
    if strings:
        found.append(value_counts(df, strings).selectExpr("feature", "value", "n", "CAST(NULL AS double) AS min", "CAST(NULL AS double) AS max"))
    if numerics:
        value = {c: clean_double(df, c) for c in numerics}
        measured = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("value"), F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max")) for c, v in value.items()]
        found.append(df.agg(F.array(*measured).alias("all")).select(F.inline("all")))
    return found[0].union(found[1]) if len(found) > 1 else found[0] if found else df.sparkSession.createDataFrame([], STATISTICS)


def save_model(df: DataFrame, features: Sequence[str], path: str) -> None:
    """Save the model of ``features`` of ``df`` to the new folder ``path``."""
    write_new_parquet(table_statistics(df, features), f"{path}/statistics")
    write_new_parquet(df.sparkSession.createDataFrame([], "file_name string"), f"{path}/files")


def merge_into_model(model: str, records: DataFrame, features: Sequence[str], path: str) -> None:
    """Save the model in folder ``model`` with ``records`` added to the new folder ``path``.

    ``records`` have the ``file_name`` they come from; files that ``model`` has seen change nothing.
    """
    spark = records.sparkSession
    old, seen = spark.read.parquet(f"{model}/statistics"), spark.read.parquet(f"{model}/files")
    new = records.join(seen, "file_name", "left_anti")
    both = old.unionByName(table_statistics(new, features)).groupBy("feature", "value")
    write_new_parquet(both.agg(F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max")), f"{path}/statistics")
    write_new_parquet(seen.union(new.select("file_name").distinct()), f"{path}/files")


def ranked_model(spark: SparkSession, path: str) -> DataFrame:
    """The saved statistics with ``idx``, the place of each string value: most frequent first, ties in code-point order."""
    statistics = spark.read.parquet(f"{path}/statistics")
    ranked, _ = ranked_counts(statistics.where("value IS NOT NULL").select("feature", "value", "n"))
    columns = ["feature", "value", "n", "idx", "min", "max"]
    return ranked.selectExpr("*", "CAST(NULL AS double) AS min", "CAST(NULL AS double) AS max").select(columns).union(
        statistics.where("value IS NULL").withColumn("idx", F.lit(None).cast("int")).select(columns)
    )


def load_preparation(spark: SparkSession, path: str, features: Sequence[str]) -> Preparation:
    """What the model in folder ``path`` knows about ``features``, for ``preparation.apply_preparation``."""
    statistics = spark.read.parquet(f"{path}/statistics").where(F.col("feature").isin(*features))
    extrema = {row["feature"]: (row["min"], row["max"]) for row in statistics.where("value IS NULL").collect()}
    strings = [c for c in features if c not in extrema]
    dictionaries, sizes = ranked_counts(statistics.where("value IS NOT NULL").select("feature", "value", "n"))
    for c in strings:
        extrema[c] = (0.0, float(sizes[c][0] - 1)) if c in sizes else (None, None)
    return Preparation(list(features), strings, dictionaries, sizes, extrema)
