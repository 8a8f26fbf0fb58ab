"""CSV exports that other programs can load without loss.

Every text is written in double quotes with quotes inside doubled, null as
nothing at all; so commas, line breaks, backslashes and outer blanks survive,
and empty text differs from null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.functions.fields import quoted

# With a line separator given, carriage returns inside of quotes are kept.
READ_OPTIONS = {"header": "false", "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "emptyValue": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def csv_record(schema: T.StructType) -> Column:
    """A row of plain values as one CSV record."""
    field = lambda f: (F.concat(F.lit('"'), F.replace(F.col(quoted(f.name)), F.lit('"'), F.lit('""')), F.lit('"'))
                       if isinstance(f.dataType, T.StringType) else F.col(quoted(f.name)).cast("string"))
    return F.concat_ws(",", *[F.coalesce(field(f), F.lit("")) for f in schema.fields])


def export_csv(df: DataFrame, path: str, folder: Column, folder_name: str = "month") -> None:
    """Write ``df`` as headerless CSV files, one folder ``<folder_name>=<value>`` for each value of ``folder``.

    Each task writes its own file in every folder it has rows for; nothing is shuffled.
    """
    df.select(folder.alias(folder_name), csv_record(df.schema).alias("value")).write.partitionBy(folder_name).text(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType, folder_name: str = "month") -> DataFrame:
    """The exported rows with the folder that each was found in, as text."""
    whole = T.StructType([*schema.fields, T.StructField(folder_name, T.StringType())])
    # The parser stands a text in for what is missing and then takes all fields equal to it as null: one that no file holds.
    missing = f"missing-{uuid.uuid4().hex}"
    return spark.read.options(**READ_OPTIONS, nullValue=missing).schema(whole).csv(path)
