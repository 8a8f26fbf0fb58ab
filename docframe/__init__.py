"""docframe: document-collection queries, loads and reports on Spark DataFrames.

The package treats a Spark DataFrame as a document collection. It reads sales
tables from headerless CSV files, JDBC databases, JSON documents and Parquet
collections; filters and projects them with document-style filter
dictionaries; runs document-style aggregation pipelines; applies inserts,
updates, deletes and change feeds as bulk DataFrame transformations; and
builds grouped, monthly and approximate reports. Every operator is built from
Spark's own DataFrame expressions so Catalyst plans it and it scales out.
"""

from docframe.functions.filters import to_predicate
from docframe.functions.values import to_value
from docframe.operators.find import find, preview
from docframe.operators.stages import aggregate

__all__ = ["aggregate", "find", "preview", "to_predicate", "to_value"]
