"""Whole delivered CSV files: header checks and splitting into text rows.

A landed file is one row ``(path, landed_at, content)``: the landing
table, or a directory read with ``wholetext`` (batch or stream).  Lines
end with LF or CR LF; the first line is the header.  Fields split on
commas outside double quotes; a quoted field loses its quotes and a
doubled quote inside it is one quote.  Columns bind by header name, so
a file with reordered columns gives the same rows.  Everything runs as
built-in array and string expressions.  Whole files are split in one task
each; :func:`read_landed_rows` reads a directory line by line, so that many
tasks share a large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import CSV_NULL_MARKERS, SOURCE_COLUMNS, STORED_FROM_SOURCE

# A file is loaded when it sits directly in a folder under incoming/ and
# its name ends in .csv (case-sensitive).
SCOPE_PATTERN = r"^incoming/[^/]+/[^/]+\.csv$"

# A comma and the field after it; commas in double quotes belong to the field,
# and a quote that is never closed runs to the end of the line.  The possessive
# repeats never step back, so long quoted fields take neither time nor stack.
FIELD = r',([^",]*+(?:"[^"]*+(?:"[^",]*+|$))*+)'

TEXT_ROW_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType(), True)]
    + [T.StructField(STORED_FROM_SOURCE[c], T.StringType(), True) for c in SOURCE_COLUMNS]
)


def in_scope(path: Column) -> Column:
    return path.rlike(SCOPE_PATTERN)


def file_lines(content: Column) -> Column:
    """Lines of a file, each without its LF or CR LF ending."""
    return F.transform(F.split(content, "\n"), lambda x: F.regexp_replace(x, "\r$", ""))


def header_names(lines: Column) -> Column:
    """Trimmed names of the header line in their places; an unnamed column is an empty name."""
    return F.transform(F.split(F.element_at(lines, 1), ","), lambda x: F.trim(x))


def data_lines(lines: Column) -> Column:
    """Non-empty lines after the header."""
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.filter(rest, lambda x: x != F.lit(""))


def landed_file_validation(files: DataFrame) -> DataFrame:
    """Per landed file: scope, missing and extra header columns, and data line count."""
    expected = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    lines = file_lines(F.col("content"))
    checked = files.select(
        "path",
        header_names(lines).alias("header"),
        F.size(data_lines(lines)).cast("long").alias("data_lines"),
    ).select(
        "path",
        F.array_sort(F.array_except(expected, F.col("header"))).alias("missing_columns"),
        F.array_sort(F.array_remove(F.array_except(F.col("header"), expected), "")).alias("extra_columns"),
        "data_lines",
    )
    status = (
        F.when(~in_scope(F.col("path")), F.lit("skipped"))
        .when(F.size("missing_columns") > 0, F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
    )
    return checked.select("path", status.alias("status"), "missing_columns", "extra_columns", "data_lines")


def _fields(line: Column) -> Column:
    plain = F.split(line, ",", -1)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def csv_text_rows(files: DataFrame) -> DataFrame:
    """One text row per non-empty data line of every in-scope file.

    Columns: ``path`` and the 19 values under stored names; a column the
    header lacks is null, extra columns are ignored, and empty fields and
    missing-value markers are null.  Other values are kept exactly.
    """
    lines = file_lines(F.col("content"))
    per_file = files.where(in_scope(F.col("path"))).select(
        "path",
        header_names(lines).alias("header"),
        data_lines(lines).alias("lines"),
    )
    positions = {c: F.array_position(F.col("header"), c).cast("int") for c in SOURCE_COLUMNS}
    rows = per_file.select(
        "path",
        *[positions[c].alias(f"pos_{i}") for i, c in enumerate(SOURCE_COLUMNS)],
        F.explode("lines").alias("line"),
    )
    return rows.withColumn("fields", _fields(F.col("line"))).select("path", *_values())


def _values() -> list[Column]:
    """The 19 values under stored names, from ``fields`` and their places ``pos_0`` to ``pos_18``."""
    values = []
    for i, c in enumerate(SOURCE_COLUMNS):
        raw_col = F.when(F.col(f"pos_{i}") > 0, F.try_element_at(F.col("fields"), F.col(f"pos_{i}")))
        values.append(_unquote_and_null(raw_col).alias(STORED_FROM_SOURCE[c]))
    return values


def _unquote_and_null(raw: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(raw, '^"(.*)"$', 1), '""', '"')
    unquoted = F.when(raw.rlike('^".*"$'), inner).otherwise(raw)
    return F.when((unquoted == F.lit("")) | unquoted.isin(CSV_NULL_MARKERS), F.lit(None).cast("string")).otherwise(
        unquoted
    )


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a file relative to a directory root given as a path or URI."""
    bare = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    bare = "/" + bare.strip("/")
    escaped = "".join("\\" + ch if not ch.isalnum() and ch != "/" else ch for ch in bare)
    return F.regexp_extract(file_path, f"^.*?{escaped}/(.*)$", 1)


def read_landed_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as (path relative to root, landed_at, content)."""
    files = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(root)
    return files.select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def _lines(spark: SparkSession, root: str, header: bool) -> DataFrame:
    """Non-empty lines of every file under ``root``, with or without the first of each; large files are split."""
    reader = spark.read.schema("line string").option("recursiveFileLookup", "true").option("header", header)
    # One column that no separator or quote ends is the whole line.
    lines = reader.option("sep", "\u0001").option("quote", "").option("lineSep", "\n").csv(root)
    return lines.select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    ).where(in_scope(F.col("path")))


def read_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """:func:`csv_text_rows` of every file under ``root``, with its ``landed_at``, for files of any size.

    The header of a file is its first line that is not blank.  Lines meet
    the places of their file's columns in a join on the path, in which
    adaptive execution splits a file that holds much of the data.
    """
    first = _lines(spark, root, header=False).where(F.col("block_start") == 0)
    first = first.withColumn("at", F.monotonically_increasing_id())
    headers = first.groupBy("path").agg(F.min_by("line", "at").alias("header"))
    names = header_names(F.array("header"))
    places = headers.select(
        "path", *[F.array_position(names, c).cast("int").alias(f"pos_{i}") for i, c in enumerate(SOURCE_COLUMNS)]
    )
    lines = _lines(spark, root, header=True).where(F.col("line") != "")
    rows = lines.join(places, "path").withColumn("fields", _fields(F.col("line")))
    return rows.select("path", "landed_at", *_values())
