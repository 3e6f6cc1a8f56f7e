"""String indexing: each string value replaced by its frequency rank.

The dictionary of a column holds every distinct non-NULL value with its row count
``n`` and its 0-based rank ``idx``: most frequent first (``desc``) or least frequent
first (``asc``), ties broken by ascending code-point order of the value.  Values
compare exactly, so case, spaces and tabs make different values.  NULL is not ranked
and stays NULL.

Ranking must not pull a column's dictionary into one task: a near-unique column has
as many entries as the table has rows.  :func:`position_within` numbers rows of a
range-partitioned sort from per-partition counts, so no task holds more than its own
partition.  Dictionaries are joined back by broadcast when their measured size is
small, and by a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweights.functions.rows import quoted
from cellweights.session import checkpointed

# Dictionaries up to this many bytes (values plus per-entry overhead) are broadcast.
BROADCAST_DICTIONARY_BYTES = 64 * 1024 * 1024
# Dictionaries up to this many entries are ranked by a window inside one task per column.
WINDOW_RANK_ENTRIES = 1_000_000
# A value held by more rows than this is salted when its dictionary is joined by shuffle.
HOT_VALUE_ROWS = 1_000_000
ENTRY_OVERHEAD_BYTES = 48


def position_within(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], out: str = "pos"
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group, in ``order``.

    Rows are range-partitioned and sorted by ``(group, order)``; a row's position is
    the count of its group's rows in earlier partitions plus its place in its own
    partition.  Only the per-partition counts (partitions × groups rows) are gathered,
    so a group may be as large as the table.  ``order`` must make rows unique within a
    group for positions to be repeatable.
    """
    keys = [F.col(g) for g in group_cols] + list(order)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
        .transform(checkpointed)
    )
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_pid", *group_cols, "_offset", "_first")
    return (
        tagged.join(F.broadcast(offsets), ["_pid", *group_cols])
        .withColumn(out, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("int"))
        .drop("_pid", "_local", "_offset", "_first")
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, value, n)``: rows holding each non-NULL value of each column.

    The columns are unpivoted into one ``(feature, value)`` stream, so a single
    aggregation (partial on the map side) counts every dictionary at once.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(quoted(c)).cast("string").alias("value")) for c in cols])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.feature", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ranked_dictionaries(
    df: DataFrame, cols: Sequence[str], order: str = "desc", window_entries: int = WINDOW_RANK_ENTRIES,
) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Dictionaries ``(feature, value, n, idx)`` of ``cols`` and their sizes.

    ``order="desc"`` ranks the most frequent value 0; ``"asc"`` the least frequent.
    Ties go to the smaller value in code-point (binary) order.  The value counts are
    materialised once; their per-feature entries and bytes decide the ranking: when
    every dictionary has at most ``window_entries`` entries, a window per feature ranks
    it (one bounded task per column); otherwise :func:`position_within` ranks them
    without gathering any dictionary into one task.  The ranked dictionaries are
    checkpointed, since each is joined back once per column.
    """
    return ranked_counts(value_counts(df, cols).transform(checkpointed), order, window_entries)


def ranked_counts(
    counts: DataFrame, order: str = "desc", window_entries: int = WINDOW_RANK_ENTRIES,
) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """:func:`ranked_dictionaries` of values that are counted and stored already (``feature, value, n``)."""
    if order not in ("desc", "asc"):
        raise ValueError("order must be 'desc' or 'asc'")
    sizes = dictionary_sizes(counts)
    by_count = F.col("n").desc() if order == "desc" else F.col("n").asc()
    largest = max((entries for entries, _ in sizes.values()), default=0)
    if largest <= window_entries:
        w = Window.partitionBy("feature").orderBy(by_count, F.col("value").asc())
        ranked = counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    else:
        ranked = position_within(counts, ["feature"], [by_count, F.col("value").asc()], out="idx")
    return ranked.select("feature", "value", "n", "idx").transform(checkpointed), sizes


def string_dictionaries(df: DataFrame, cols: Sequence[str], order: str = "desc",
                        window_entries: int = WINDOW_RANK_ENTRIES) -> DataFrame:
    """``(feature, value, n, idx)`` for every string column in ``cols`` (see :func:`ranked_dictionaries`)."""
    return ranked_dictionaries(df, cols, order, window_entries)[0]


def dictionary_sizes(dictionaries: DataFrame) -> dict[str, tuple[int, int]]:
    """Entries and approximate bytes of each feature's dictionary (one small row each).

    Works on value counts or ranked dictionaries alike (``feature`` and ``value``).
    """
    rows = (
        dictionaries.groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum(F.octet_length("value") + F.lit(ENTRY_OVERHEAD_BYTES)).alias("bytes"),
        )
        .collect()
    )
    return {r["feature"]: (int(r["entries"]), int(r["bytes"])) for r in rows}


def apply_dictionaries(
    df: DataFrame,
    dictionaries: DataFrame,
    cols: Sequence[str],
    sizes: dict[str, tuple[int, int]] | None = None,
    broadcast_bytes: int = BROADCAST_DICTIONARY_BYTES,
    keep_original: bool = False,
    hot_rows: int = HOT_VALUE_ROWS,
) -> DataFrame:
    """Replace each column in ``cols`` by its rank (double) from ``dictionaries``.

    A dictionary whose measured size is at most ``broadcast_bytes`` is broadcast.  A larger one (a near-unique column) is joined by shuffle on ``(value, salt)``: values
    held by more than ``hot_rows`` rows (the dictionary's own counts tell which) are
    spread over ``ceil(n / hot_rows)`` salts, their dictionary entries repeated once per
    salt, so no join task receives more than about ``hot_rows`` rows of one value.
    With ``keep_original`` the original string is kept as ``<col>__original``.
    """
    if sizes is None:
        sizes = dictionary_sizes(dictionaries)
    out = df
    original_order = df.columns
    for c in cols:
        d = dictionaries.where(F.col("feature") == F.lit(c)).select(
            F.col("value").alias("_value"), F.col("idx").cast("double").alias("_idx"), F.col("n").alias("_rows")
        )
        if sizes.get(c, (0, 0))[1] <= broadcast_bytes:
            out = out.join(F.broadcast(d.drop("_rows")), out[quoted(c)] == F.col("_value"), "left")
        else:
            out = _salted_join(out, d, c, hot_rows)
        if keep_original:
            out = out.withColumn(f"{c}__original", F.col(quoted(c)))
        out = out.withColumn(c, F.col("_idx")).drop("_value", "_idx")
    extra = [f"{c}__original" for c in cols] if keep_original else []
    return out.select(*map(quoted, [*original_order, *extra]))


def _salted_join(df: DataFrame, d: DataFrame, c: str, hot_rows: int) -> DataFrame:
    """Left join of ``df`` with dictionary ``d`` of column ``c`` on ``(value, salt)``."""
    salts = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(hot_rows))).cast("int")
    hot = d.where(F.col("_rows") > hot_rows).select(F.col("_value").alias("_hot"), salts.alias("_salts"))
    # Hot values are few (at most rows / hot_rows of them), so their salt counts are broadcast.
    tagged = df.join(F.broadcast(hot), df[quoted(c)] == F.col("_hot"), "left").drop("_hot")
    # NULL matches nothing, so its rows may go anywhere: they are spread by their other columns.
    spread = F.xxhash64(*map(quoted, df.columns))
    row_salt = F.when(tagged[quoted(c)].isNull(), F.pmod(spread, F.lit(1 << 20))).when(
        F.col("_salts").isNotNull(), F.pmod(spread, F.col("_salts").cast("bigint"))
    ).otherwise(F.lit(0)).cast("int")
    tagged = tagged.withColumn("_salt", row_salt).drop("_salts")
    replicated = d.select(
        "_value", "_idx", F.explode(F.sequence(F.lit(0), salts - 1)).alias("_entry_salt")
    )
    cond = (tagged[quoted(c)] == replicated["_value"]) & (tagged["_salt"] == replicated["_entry_salt"])
    return tagged.join(replicated, cond, "left").drop("_salt", "_entry_salt")
