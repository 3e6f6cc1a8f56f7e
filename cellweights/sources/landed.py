"""Landed delimited text: names files, headerless contact files and trial files.

Landed text arrives as *line tables*: one row per line of a landed file, with
``line_id`` (stable across re-landings of the same file), ``file_name``, ``line_no``,
``arrived_at`` and ``line``, or as text files (:func:`read_delimited_text`).

Parsing is column expressions only (``split``, strict regular-expression checks and
small array expressions), evaluated inside the scan's stage; there is no per-row Python.
A line is *good* when it has exactly the declared number of fields and every
non-empty field parses as its declared type; every other non-empty line goes to a
quarantine with a reason, never to the output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.functions.parsing import empty_to_null, parse_as, parses_as

# Declared layout of the contact files: column name and type, label last.
CONTACT_SCHEMA = (
    ("separation", "int"),
    ("aa_i", "string"),
    ("aa_j", "string"),
    ("ss_i", "string"),
    ("ss_j", "string"),
    ("sa_i", "double"),
    ("sa_j", "double"),
    ("conservation_i", "double"),
    ("conservation_j", "double"),
    ("hydro_i", "double"),
    ("hydro_j", "double"),
    ("coevolution", "double"),
    ("mutual_info", "double"),
    ("pssm_00", "int"),
    ("pssm_01", "int"),
    ("pssm_02", "int"),
    ("pssm_03", "int"),
    ("pssm_04", "int"),
    ("pssm_05", "int"),
    ("pssm_06", "int"),
    ("pssm_07", "int"),
    ("pssm_08", "int"),
    ("pssm_09", "int"),
    ("class", "string"),
)

# Header line and declared layout of the pipe-separated trial files.
TRIAL_HEADER = "separation|sa_i|ss_i|aa_i|coevolution|hydro_i|loop_kind|class"
TRIAL_SCHEMA = (
    ("separation", "int"),
    ("sa_i", "double"),
    ("ss_i", "string"),
    ("aa_i", "string"),
    ("coevolution", "double"),
    ("hydro_i", "double"),
    ("loop_kind", "string"),
    ("class", "int"),
)

WHITESPACE_EDGES = r"^\s+|\s+$"


def strip_white(c: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, WHITESPACE_EDGES, "")


# ---------------------------------------------------------------- names files


def name_records(lists: DataFrame) -> DataFrame:
    """``(list_id, position, record)``: each body cut at every comma, untrimmed.

    A body ending in a comma adds no empty last record.
    """
    pieces = F.split(F.col("body"), ",", -1)
    trimmed_end = F.when(
        F.col("body").endswith(","), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    return lists.select("list_id", F.posexplode(trimmed_end).alias("position", "record")).select(
        "list_id", F.col("position").cast("int").alias("position"), "record"
    )


def parsed_names(lists: DataFrame, label: str = "class") -> DataFrame:
    """``(list_id, file_name, names)`` under each file's convention, names trimmed.

    A ``.header`` file separates names by ``", "`` and leaves out the label, which is
    appended; any other file separates by ``","`` and names the label itself.
    """
    header_style = F.col("file_name").endswith(".header")
    raw = F.when(header_style, F.split(F.col("body"), ", ", -1)).otherwise(F.split(F.col("body"), ",", -1))
    trimmed = F.transform(raw, strip_white)
    names = F.when(header_style, F.concat(trimmed, F.array(F.lit(label)))).otherwise(trimmed)
    return lists.select("list_id", "file_name", names.alias("names"))


def check_names(lists: DataFrame, expected: int = len(CONTACT_SCHEMA), label: str = "class") -> DataFrame:
    """Validate each names file: exact count, no empty or repeated name, label last."""
    p = parsed_names(lists, label)
    n = F.size("names")
    valid = (
        (n == expected)
        & ~F.exists("names", lambda x: x == F.lit(""))
        & (F.size(F.array_distinct("names")) == n)
        & (F.element_at("names", -1) == F.lit(label))
    )
    return p.select("list_id", "file_name", "names", n.cast("int").alias("n_names"), valid.alias("valid"))


def names_of_list(lists: DataFrame, list_id: int, separator: str, append_label: str | None) -> list[str]:
    """Names of one list: split on ``separator``, trimmed, the label appended if given.

    Fails unless the result has the declared column count with distinct names.
    """
    rows = lists.where(F.col("list_id") == list_id).select("body").collect()
    if len(rows) != 1:
        raise ValueError(f"names list {list_id} not found exactly once")
    return names_in(rows[0]["body"], separator, append_label)


def names_in(body: str, separator: str, append_label: str | None) -> list[str]:
    """Names in the text of one names file, under the rules of :func:`names_of_list`."""
    names = [n.strip() for n in body.split(separator)]
    if append_label:
        names.append(append_label)
    if len(names) != len(CONTACT_SCHEMA) or len(set(names)) != len(names) or "" in names:
        raise ValueError(f"the names file gives {len(names)} names, expected {len(CONTACT_SCHEMA)} distinct")
    return names


def contact_layout(names: Sequence[str]) -> list[tuple[str, str]]:
    """Declared ``(name, type)`` of each column, in the order the names file gives."""
    types = dict(CONTACT_SCHEMA)
    unknown = [n for n in names if n not in types]
    if unknown:
        raise ValueError(f"names without a declared type: {unknown}")
    return [(n, types[n]) for n in names]


# ---------------------------------------------------------------- line tables


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each ``line_id`` once (its earliest landing), ``\\r`` before the break dropped, empty lines skipped."""
    first = lines.groupBy("line_id").agg(
        F.min_by(F.struct("file_name", "line_no", "line"), "arrived_at").alias("l")
    )
    text = F.regexp_replace(F.col("l.line"), "\r$", "")
    return first.select(
        "line_id", F.col("l.file_name").alias("file_name"), F.col("l.line_no").alias("line_no"), text.alias("line")
    ).where(F.col("line") != "")


def split_fields(line: Column, separator: str) -> Column:
    """All fields of a line, trailing empty ones included."""
    return F.split(line, "\\" + separator if separator in "|.^$*+?()[]{}\\" else separator, -1)


def quoted_fields(line: Column, separator: str) -> Column:
    """All fields of a line; a field in double quotes may hold separators, and quotes in it are doubled.

    A field that only starts with a quote, or has text after the closing one, is taken as written.
    """
    cut = f"\\x{{{ord(separator):x}}}"
    whole = rf'{cut}(?:"([^"]*+(?:""[^"]*+)*+)"(?={cut}|\z)|([^{cut}]*+))'
    found = lambda group: F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(whole), F.lit(group))
    unquoted = F.zip_with(found(1), found(2), lambda inside, plain: F.concat(F.replace(inside, F.lit('""'), F.lit('"')), plain))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(split_fields(line, separator))


def field_ok(field: Column, type_name: Column) -> Column:
    """TRUE when a field is empty or parses as the type named in ``type_name``."""
    return (
        F.when(field.isNull() | (field == F.lit("")), F.lit(True))
        .when(type_name == F.lit("int"), parses_as(field, "int"))
        .when(type_name == F.lit("bigint"), parses_as(field, "bigint"))
        .when(type_name == F.lit("double"), parses_as(field, "double"))
        .otherwise(F.lit(True))
    )


def check_fields(
    lines: DataFrame, layout: Sequence[tuple[str, str]], separator: str, cut: Callable[[Column, str], Column] = split_fields
) -> DataFrame:
    """Add ``fields``, made by ``cut``, ``n_fields`` and ``reason`` (NULL for a good line).

    ``reason`` is ``field_count`` when the count differs from the layout, else
    ``type:<column>`` for the first column whose non-empty field does not parse.  The
    check is one small array expression, whatever the number of columns.
    """
    types = F.array(*[F.lit(t) for _, t in layout])
    names = F.array(*[F.lit(n) for n, _ in layout])
    out = lines.withColumn("fields", cut(F.col("line"), separator)).withColumn(
        "n_fields", F.size("fields").cast("int")
    )
    first_bad = F.array_position(F.zip_with("fields", types, field_ok), False)
    reason = F.when(F.col("n_fields") != len(layout), F.lit("field_count")).when(
        first_bad > 0, F.concat(F.lit("type:"), F.element_at(names, first_bad.cast("int")))
    )
    return out.withColumn("reason", reason)


def typed_records(checked: DataFrame, layout: Sequence[tuple[str, str]], keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Good lines as typed columns; strings exactly as written, empty fields NULL."""
    cols = [F.col(k) for k in keep]
    for i, (name, typ) in enumerate(layout):
        f = empty_to_null(F.get(F.col("fields"), F.lit(i)))
        cols.append(parse_as(f, typ).alias(name))
    return checked.where(F.col("reason").isNull()).select(*cols)


def quarantine(checked: DataFrame) -> DataFrame:
    """Bad lines: ``line_id, file_name, line_no, n_fields, reason``."""
    return checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "n_fields", "reason")


def infer_columns(lines: DataFrame, n_columns: int, separator: str = ",") -> DataFrame:
    """Infer each column's type from the data: ``column, position, inferred_type, null_count``.

    A column is ``int`` if every non-NULL value is a 32-bit decimal integer, else
    ``bigint`` within 64 bits, else ``double`` if every value is a decimal number, else
    ``string`` (also when it holds no value).  Missing fields of short lines and empty
    fields are NULL; fields past ``n_columns`` are ignored.  Cells are aggregated in
    long form by position, one small key per column.
    """
    fields = split_fields(F.col("line"), separator)
    cells = lines.select(fields.alias("f"), F.explode(F.sequence(F.lit(0), F.lit(n_columns - 1))).alias("k"))
    v = empty_to_null(F.get(F.col("f"), F.col("k")))
    per_col = cells.select("k", v.alias("v")).groupBy("k").agg(
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count("v").alias("c"),
        F.bool_and(F.coalesce(parses_as(F.col("v"), "int"), F.lit(True))).alias("i"),
        F.bool_and(F.coalesce(parses_as(F.col("v"), "bigint"), F.lit(True))).alias("b"),
        F.bool_and(F.coalesce(parses_as(F.col("v"), "double"), F.lit(True))).alias("d"),
    )
    inferred = (
        F.when(F.col("c") == 0, F.lit("string"))
        .when(F.col("i"), F.lit("int"))
        .when(F.col("b"), F.lit("bigint"))
        .when(F.col("d"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return per_col.select(
        F.concat(F.lit("_c"), F.col("k").cast("string")).alias("column"),
        F.col("k").cast("int").alias("position"),
        inferred.alias("inferred_type"),
        "null_count",
    )


# ---------------------------------------------------------------- trial files


def header_mismatches(lines: DataFrame, header: str = TRIAL_HEADER) -> int:
    """Number of files whose line 0 differs from ``header`` (or that lack one)."""
    per_file = lines.groupBy("file_name").agg(
        F.count_if((F.col("line_no") == 0) & (F.col("line") == F.lit(header))).alias("ok"),
        F.count_if(F.col("line_no") == 0).alias("headers"),
    )
    return per_file.where((F.col("ok") != 1) | (F.col("headers") != 1)).count()


def checked_trial_lines(lines: DataFrame, header: str = TRIAL_HEADER) -> DataFrame:
    """Data lines of the trial files, checked against their layout; fails on a bad header."""
    bad = header_mismatches(lines, header)
    if bad:
        raise ValueError(f"{bad} trial files do not start with the header {header!r}")
    data = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    return check_fields(data, TRIAL_SCHEMA, "|")


# ---------------------------------------------------------------- text files


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line, at`` of all text files under ``path``.

    Large files are split between tasks at line feeds.  A carriage return before a line feed or
    at the end of a file belongs to the line break, and a final line break adds no line.  ``at``
    orders the lines of a file's first block, so the smallest is its first line; it is NULL in others.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("at"),
    )


def check_headers(lines: DataFrame, header: str) -> None:
    """Fail unless every text file that has lines starts with ``header``."""
    firsts = lines.where(F.col("at").isNotNull()).groupBy("file_name").agg(F.min_by("line", "at").alias("line"))
    bad = firsts.where(F.col("line") != F.lit(header)).count()
    if bad:
        raise ValueError(f"{bad} files do not start with the header {header!r}")


def read_delimited_text(
    spark: SparkSession, path: str, layout: Sequence[tuple[str, str]], separator: str, header: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read delimited text files against a declared layout: ``(records, quarantine)``.

    Records have the layout's columns; empty lines are skipped.  Fields may be quoted but hold no line
    breaks (:mod:`cellweights.sources.quoted` reads those).  An empty field, quoted or not, is NULL.  With ``header``, each file must
    start with it (the job fails otherwise), and no line equal to it is a record.  Quarantined
    lines are ``file_name, line, n_fields, reason``; a header repeated further down its file is
    among them with the reason ``header``.
    """
    lines = lines_from_text(spark, path)
    data = lines.where(F.col("line") != "")
    if header is not None:
        check_headers(lines, header)
        data = data.where(F.col("line") != F.lit(header))
    checked = check_fields(data, layout, separator, cut=quoted_fields)
    bad_lines = checked.where(F.col("reason").isNotNull()).select("file_name", "line", "n_fields", "reason")
    if header is not None:
        headers = lines.where(F.col("line") == F.lit(header)).groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
        repeated = headers.where("n > 1").select("file_name", F.explode(F.sequence(F.lit(2), F.col("n"))).alias("copy"))
        bad_lines = bad_lines.unionByName(
            repeated.select("file_name", F.lit(header).alias("line"), F.lit(len(layout)).alias("n_fields"), F.lit("header").alias("reason"))
        )
    return typed_records(checked, layout, keep=()), bad_lines


def read_named_text(spark: SparkSession, path: str, names: Sequence[str], text_columns: Sequence[str] = ()) -> DataFrame:
    """Headerless comma-separated text of any width, its columns named by position.

    A column is ``double`` if every field with a value is a number or ``NaN``, else ``string``;
    ``text_columns`` stay text.  Fields may be quoted; empty ones are NULL.  Fails if a name is empty or repeats,
    or if a line has another number of fields than there are names.
    """
    if len(set(names)) != len(names) or "" in names:
        raise ValueError("the names of the columns must be distinct and not empty")
    fields = quoted_fields(F.col("line"), ",")
    cells = lines_from_text(spark, path).where("line != ''").select(fields.alias("f"))
    value = [empty_to_null(F.get("f", F.lit(i))) for i in range(len(names))]
    found = cells.agg(
        F.count_if(F.size("f") != len(names)).alias("bad"),
        *[F.bool_and(parses_as(v, "double") | (v == "NaN")).alias(f"n{i}") for i, v in enumerate(value)],
    ).first()
    if found["bad"]:
        raise ValueError(f"{found['bad']} lines do not have {len(names)} fields")
    return cells.select(*[
        (v if name in text_columns or found[f"n{i}"] is False else v.try_cast("double")).alias(name)
        for i, (name, v) in enumerate(zip(names, value))
    ])
