"""Structured Streaming over landed contact files.

The landing area receives line tables (Parquet files of ``line_id, file_name, line_no,
written_at, arrived_at, line`` — one file per landed copy of a contact file).  The
queries read it with the file source, so each landed file is read once; progress
(source offsets, deduplication state and sink log) lives in a checkpoint folder, and a
query started again on the same folders resumes where it stopped.

Every query keeps each ``line_id`` once with streaming deduplication: its state holds
the ids already seen, so a file that lands again, however late, adds nothing.  Nothing
is dropped for lateness, so there is no watermark and the state grows with the number
of distinct lines; it is kept in the RocksDB state store unless another provider is set.
Every micro-batch opens and commits the state of each partition, so a stream has only as many
of them as the cluster has task slots (:func:`state_for_slots`) and saves changes, not whole states.

* :func:`start_ingest` appends every unique non-empty line to one Parquet table through
  the exactly-once file sink, good records and quarantined lines side by side
  (``reason`` NULL for a record); :func:`ingested_records` and
  :func:`ingested_quarantine` read the two views of it.
* :func:`start_running_aggregate` keeps an aggregate (class counts, column extrema,
  string dictionaries) up to date; each micro-batch writes the complete result as a
  snapshot, and :func:`latest_snapshot` reads the newest complete one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellweights.operators.columns import binary_class
from cellweights.operators.indexing import position_within
from cellweights.functions.parsing import empty_to_null, parse_as
from cellweights.sources.folders import complete_attempt, subfolders
from cellweights.sources import landed

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, written_at timestamp, arrived_at timestamp, line string"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 8


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set.

    The set of ingested line ids grows with the stream; RocksDB keeps it off the JVM heap, and a
    micro-batch saves only what it changed.
    """
    for key, value in ((STATE_PROVIDER_KEY, ROCKSDB_PROVIDER), (CHANGELOG_KEY, "true")):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def state_for_slots(spark: SparkSession) -> Iterator[None]:
    """A stream first started inside keeps its state in one partition per task slot.

    It has at least ``LEAST_STATE_PARTITIONS``, as a cluster may still be growing, and never more than
    the session's shuffle partitions.  A stream that resumes keeps the number it began with.
    """
    configured = spark.conf.get(PARTITIONS_KEY)
    slots = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(PARTITIONS_KEY, min(int(configured), slots))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_KEY, configured)


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed line tables, oldest file first.

    A file counts however old its modification time is: by default the file source would
    silently skip one that is a week older than the newest file seen.
    """
    use_disk_state(spark)
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def unique_checked(stream: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each ``line_id`` once, ``\\r`` dropped, empty lines skipped, fields checked."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    lines = (
        stream.dropDuplicates(["line_id"])
        .select("line_id", "file_name", "line_no", text.alias("line"))
        .where(F.col("line") != "")
    )
    return landed.check_fields(lines, landed.contact_layout(names), ",")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def start_ingest(
    spark: SparkSession, landing_dir: str, names: Sequence[str], table_dir: str, checkpoint_dir: str, *,
    available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest: every unique line appended to ``table_dir`` (exactly once)."""
    layout = landed.contact_layout(names)
    checked = unique_checked(landed_lines(spark, landing_dir, max_files_per_trigger), names)
    typed = [
        F.when(F.col("reason").isNull(), parse_as(empty_to_null(F.get(F.col("fields"), F.lit(i))), t)).alias(n)
        for i, (n, t) in enumerate(layout)
    ]
    rows = checked.select("line_id", "file_name", "line_no", "n_fields", "reason", *typed)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    with state_for_slots(spark):
        return _trigger(writer, available_now, processing_time).start(table_dir)


def ingested_records(spark: SparkSession, table_dir: str, names: Sequence[str]) -> DataFrame:
    """Good records of the ingest table: ``line_id`` and the named columns."""
    return spark.read.parquet(table_dir).where(F.col("reason").isNull()).select("line_id", *names)


def ingested_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined lines of the ingest table."""
    return spark.read.parquet(table_dir).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "n_fields", "reason"
    )


# ---------------------------------------------------------------- running aggregates


def good_records(stream: DataFrame, names: Sequence[str]) -> DataFrame:
    """Typed good records of a line stream (each ``line_id`` once)."""
    checked = unique_checked(stream, names)
    return landed.typed_records(checked, landed.contact_layout(names))


def class_count_agg(records: DataFrame) -> DataFrame:
    """Good records per 0/1 class."""
    return records.groupBy(binary_class(F.col("class")).alias("class")).agg(F.count(F.lit(1)).alias("n"))


def extrema_agg(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: min, max and non-NULL count of each column (NaN ignored)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.count(v).alias(f"n{i}")]
    return records.agg(*aggs)


def extrema_rows(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot an :func:`extrema_agg` snapshot: ``column, position, min, max, n``."""
    per_col = F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"),
                 F.col(f"n{i}").alias("n"))
        for i, c in enumerate(columns)
    ]))
    return snapshot.select(per_col.alias("position", "s")).select(
        "s.column", F.col("position").cast("int").alias("position"), "s.min", "s.max", "s.n"
    )


def value_count_agg(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, value, n)`` of the string columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns]))
    return (
        records.select(pairs.alias("p")).select("p.feature", "p.value").where(F.col("value").isNotNull())
        .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    )


def ranked_dictionary(snapshot: DataFrame) -> DataFrame:
    """Rank a value-count snapshot: most frequent first, ties by code point."""
    ranked = position_within(snapshot, ["feature"], [F.col("n").desc(), F.col("value").asc()], out="idx")
    return ranked.select("feature", "value", "n", "idx")


def start_running_aggregate(
    spark: SparkSession, landing_dir: str, names: Sequence[str], aggregate: Callable[[DataFrame], DataFrame],
    snapshot_dir: str, checkpoint_dir: str, *, available_now: bool = True, processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``aggregate(good records)`` up to date; each micro-batch writes a snapshot.

    Snapshots go to ``snapshot_dir/batch-<id>/attempt-<uuid>``; a replayed batch writes a
    new attempt instead of touching an earlier one.
    """
    result = aggregate(good_records(landed_lines(spark, landing_dir, max_files_per_trigger), names))

    def write_snapshot(df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{snapshot_dir}/batch-{batch_id:09d}/attempt-{uuid.uuid4().hex[:12]}")

    writer = (
        result.writeStream.outputMode("complete").foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_dir)
    )
    with state_for_slots(spark):
        return _trigger(writer, available_now, processing_time).start()


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame | None:
    """The newest complete snapshot, or None before the first micro-batch."""
    for name in reversed(subfolders(spark, snapshot_dir)):
        attempt = complete_attempt(spark, f"{snapshot_dir.rstrip('/')}/{name}")
        if attempt:
            return spark.read.parquet(attempt)
    return None
