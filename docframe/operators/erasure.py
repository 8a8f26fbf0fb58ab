"""Erasure of one person from tables that hold records about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.operators.joins import bounded_broadcast
from docframe.session import materialize
from docframe.sources.tables import table_path

_FIELD = r'(?:[^,"]++|"[^"]*+(?:"|\z))*+'  # up to the next comma outside double quotes


def names_person(person_id: int, person_name: str, id_value: Column, name: Column) -> Column:
    """Whether a record's id or name is the person's; never null.

    Case and outer blanks of names don't matter.
    """
    same = (id_value.cast("string") == str(person_id), F.lower(F.trim(name)) == person_name.strip(" ").lower())
    return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))


def line_field(line: Column, place: int) -> Column:
    """Field ``place`` (from 0) of a CSV line without its quotes and outer blanks; empty if the line is shorter."""
    value = F.regexp_extract(line, f"^(?:{_FIELD},){{{place}}}({_FIELD})", 1)
    return F.trim(F.regexp_replace(value, '["\r]', ""))


def changes_to_erase(changes: DataFrame, named: Column, erased_docs: DataFrame) -> DataFrame:
    """``changes`` with a column ``erase``: those that name the person, and all others of the erased documents.

    ``erased_docs(_id)`` are the documents erased from the collection; those
    that an erased insert would add count as well.
    """
    inserts = changes.where(named & (F.col("op") == "insert")).select("target_id")
    targets = materialize(erased_docs.select(F.col("_id").alias("target_id")).union(inserts).distinct())
    marked = changes.join(bounded_broadcast(targets.withColumn("gone", F.lit(True))), "target_id", "left")
    return marked.select(*changes.columns, (named | F.col("gone").isNotNull()).alias("erase"))


def erase_rows(table: DataFrame, erase: Column, name: str, folder: str) -> DataFrame:
    """Store ``table`` without the rows to erase in ``folder`` and report those: ``(source, record)``.

    ``record`` is the first column as text, each value once. Erased rows are
    read again for the report rather than stored anywhere.
    """
    columns = [c for c in table.columns if c != "erase"]
    table.where(~erase).select(*columns).write.parquet(table_path(folder, name))
    return table.where(erase).select(F.lit(name).alias("source"), F.col(columns[0]).cast("string").alias("record")).distinct()
