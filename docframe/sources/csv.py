"""Headerless sales CSV files, read permissively with a fixed schema.

Parsing follows Spark's CSV reader with leading blanks ignored and trailing
blanks kept: commas inside double quotes do not split and the quotes go;
empty or missing fields are NULL; an integer field that is not a plain integer
(``"25 "``, ``"12.5"``) is NULL while the rest of the row is kept; fields past
the schema are ignored; empty lines give no row; a header line is an ordinary
row. ``read_csv`` is the plain scan. ``read_csv_lines`` also returns where each
row came from (file and 1-based line number), which loaders need to log and
resume work per file; it numbers lines without gathering a file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.operators.joins import bounded_broadcast
from docframe.sources.paths import qualified_prefix

# The sales table layout: salesperson id, name, department, units, yyyyMMdd day.
SALES_SCHEMA = T.StructType([
    T.StructField("ID", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Department", T.StringType()),
    T.StructField("SaleNo", T.IntegerType()),
    T.StructField("Date", T.StringType()),
])
SALES_FIELDS = [f.name for f in SALES_SCHEMA.fields]

CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "false",
    # Quotes inside quoted fields are doubled; a backslash is an ordinary character.
    "escape": '"',
}


def string_schema(names: str) -> T.StructType:
    """All-text schema from space-separated column names, e.g. ``"ID name Date"``."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names.split(" ")])


def read_csv(spark: SparkSession, paths, schema: T.StructType = SALES_SCHEMA,
             recursive: bool = True) -> DataFrame:
    """Scan headerless CSV files (a folder is read with all its sub-folders)."""
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(paths)


def read_csv_strings(spark: SparkSession, paths, names: str = "ID name Department SaleNo Date") -> DataFrame:
    """Scan the same files with every column as text."""
    return read_csv(spark, paths, string_schema(names))


def plain_name(path: Column) -> Column:
    """A file path as it is named: Spark reports blanks and other characters as ``%20`` and the like."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def strip_final_cr(line) -> Column:
    """Drop one carriage return at the end of a line."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def parse_csv_line(line, schema: T.StructType = SALES_SCHEMA) -> Column:
    """Parse one CSV line (a final carriage return dropped) into a struct."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(strip_final_cr(line), F.lit(ddl), CSV_OPTIONS)


def is_blank_line(line) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(strip_final_cr(c)) == ""


def number_lines(raw: DataFrame, path_col: str = "__path") -> DataFrame:
    """Add ``line_no`` (1-based, per file) to raw text rows read in file order.

    ``raw`` must come straight from a text scan with ``__rid`` =
    ``monotonically_increasing_id()``. Within one scan task the rows of one
    file split are consecutive ids, and a file's splits are read in byte
    order, so a line's number is the row count of its file's earlier splits
    plus its position inside its own split. The per-split counts form a small
    table (one row per split), so no file is ever gathered into one task.
    """
    part = F.shiftright(F.col("__rid"), 33)
    splits = raw.groupBy(F.col(path_col), part.alias("__part")).agg(
        F.min("__rid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(path_col).orderBy("__first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    numbered = raw.withColumn("__part", part).join(
        bounded_broadcast(offsets.select(path_col, "__part", "__first", "__offset")), [path_col, "__part"])
    return numbered.withColumn(
        "line_no", (F.col("__offset") + F.col("__rid") - F.col("__first") + 1).cast("int"))


def relative_name(path: Column, prefix: str) -> Column:
    """A reported file path as the plain name below ``prefix``."""
    return plain_name(F.when(path.startswith(prefix), path.substr(F.lit(len(prefix) + 1), F.length(path))).otherwise(path))


def landed_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """``(path, file_name)`` of every file below ``root``, those without rows included; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    path = F.col("_metadata.file_path")
    return files.select(path.alias("path"), relative_name(path, qualified_prefix(spark, root)).alias("file_name"))


def read_csv_lines(spark: SparkSession, root: str, schema: T.StructType = SALES_SCHEMA,
                   glob: str = "*.csv", only: list[str] | None = None) -> DataFrame:
    """Parsed CSV rows with ``file_name`` (path below ``root``) and ``line_no``.

    Columns: file_name, line_no, then the schema's fields. Blank lines keep
    their number but give no row. ``only`` lists the paths (as ``landed_files``
    gives them) to read; Spark leaves all other files closed.
    """
    prefix = qualified_prefix(spark, root)
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
    if only is not None:
        files = files.where(F.col("_metadata.file_path").isin(only) if only else F.lit(False))
    raw = (files.select(F.col("_metadata.file_path").alias("__path"), F.col("value"),
                   F.monotonically_increasing_id().alias("__rid")))
    return parse_positioned_lines(number_lines(raw), prefix, schema)


def parse_positioned_lines(numbered: DataFrame, prefix: str, schema: T.StructType = SALES_SCHEMA) -> DataFrame:
    """Parse numbered raw lines; file names are made relative to ``prefix``."""
    return (numbered.where(~is_blank_line("value"))
            .select(relative_name(F.col("__path"), prefix).alias("file_name"), "line_no", parse_csv_line("value", schema).alias("__row"))
            .select("file_name", "line_no", *[F.col("__row").getField(f.name).alias(f.name) for f in schema.fields]))
