"""Jobs over landed text files themselves, of any size and number.

The data folder holds ``contacts`` (headerless comma-separated files), ``contacts.header`` (their
column names, separated by ``", "``, without the label) and ``trials`` (pipe-separated files, each
starting with its own header line).  For :func:`rank_named_text` it holds ``table`` (headerless
comma-separated files of any width) and ``table.names`` (their column names, separated by ``","``).

:func:`read_quoted_text` finds one table in two layouts: ``comma`` (headerless, comma-separated) with its
``comma.names``, and ``pipe`` (pipe-separated, with a header in each file).  :func:`read_sequence_text` reads
the files in ``sequences``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.operators.columns import feature_columns
from cellweights.plans.preparation import prepare_table
from cellweights.plans.weighing import rank_value_frame, value_frame
from cellweights.session import new_work_path
from cellweights.sources import landed, quoted, sequences
from cellweights.sources.parquet import write_and_reload, write_new_parquet

#: Columns of the quoted text tables.
TEXT_COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string", "n_chars": "bigint"}


def _ingested(spark: SparkSession, records: DataFrame, bad_lines: DataFrame, out: str) -> DataFrame:
    write_new_parquet(bad_lines, f"{out}/quarantine")
    return write_and_reload(spark, records, f"{out}/records")


def read_contact_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact files as one named, typed Parquet table; bad lines go to a quarantine beside it."""
    root = data_dir.rstrip("/")
    body = spark.read.text(f"{root}/contacts.header", wholetext=True).first()["value"]
    layout = landed.contact_layout(landed.names_in(body, ", ", "class"))
    return _ingested(spark, *landed.read_delimited_text(spark, f"{root}/contacts", layout, ","), new_work_path(spark, "contact-text"))


def read_trial_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial files as one typed Parquet table; headers are checked, bad lines quarantined."""
    path = f"{data_dir.rstrip('/')}/trials"
    found = landed.read_delimited_text(spark, path, landed.TRIAL_SCHEMA, "|", header=landed.TRIAL_HEADER)
    return _ingested(spark, *found, new_work_path(spark, "trial-text"))


def rank_named_text(
    spark: SparkSession, data_dir: str, ids: Sequence[str] = ("pair.id", "chain.id"), label: str = "class", k: int = 90,
) -> DataFrame:
    """From raw text to ranked features: name and type the columns, prepare, balance, weigh and rank.

    ``ids`` are no features, and the first of them keys the balancing.  The prepared table and the
    balanced, weighted one are written as Parquet.
    """
    root = data_dir.rstrip("/")
    body = spark.read.text(f"{root}/table.names", wholetext=True).first()["value"]
    names = [n.strip() for n in body.split(",")]
    table = landed.read_named_text(spark, f"{root}/table", names, text_columns=[*ids, label])
    prepared = write_and_reload(spark, prepare_table(table, label, ids), new_work_path(spark, "prepared-text"))
    features = feature_columns(prepared, label, ids)
    values = value_frame(prepared, ids[0], features, label).toDF("row_id", "class", "values")
    return rank_value_frame(
        spark, values, "row_id", len(features), names=features, k=k, export_path=new_work_path(spark, "weighted-text"),
    )


def read_quoted_text(spark: SparkSession, data_dir: str, types: Mapping[str, str] = TEXT_COLUMNS) -> DataFrame:
    """The records of both layouts, with ``layout`` first, in the columns of ``types``.

    Each layout becomes a Parquet table of its own, with the damaged records in its quarantine.
    """
    root, out = data_dir.rstrip("/"), new_work_path(spark, "quoted-text")
    body = spark.read.text(f"{root}/comma.names", wholetext=True).first()["value"]
    comma, _ = quoted.ingest_quoted_text(spark, f"{root}/comma", quoted.layout_from_names(body, types), ",", f"{out}/comma")
    pipe, _ = quoted.ingest_quoted_text(spark, f"{root}/pipe", list(types.items()), "|", f"{out}/pipe", header=True)
    columns = [f"`{name}`" for name in types]
    return comma.select(F.lit("comma").alias("layout"), *columns).union(pipe.select(F.lit("pipe"), *columns))


def read_sequence_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pair_id, window_i`` of every record of the sequence files; records without a number go to a quarantine."""
    path, out = f"{data_dir.rstrip('/')}/sequences", new_work_path(spark, "sequences")
    return sequences.ingest_sequences(spark, path, out, "pair_id", "window_i")[0]
