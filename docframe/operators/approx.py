"""Approximate and sampled reports that stay cheap at any scale.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both mergeable partial aggregates, so no group's values are ever gathered in
one place. Heavy hitters use exact per-key counts, which are combined
map-side and therefore cost no more than a sketch. Sampling hashes each
document's key with the seed, so a sample is the same whatever the
partitioning or the number of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.functions.fields import quoted

_HASH_BITS = 53


def approx_distinct(df: DataFrame, key: str = "Department", field: str = "ID",
                    rsd: float = 0.01, name: str = "approx_reps") -> DataFrame:
    """Estimated number of distinct non-null ``field`` values per ``key``."""
    return df.groupBy(F.col(quoted(key))).agg(
        F.approx_count_distinct(F.col(quoted(field)), rsd).cast("long").alias(name))


def approx_quantiles(df: DataFrame, key: str = "Department", field: str = "SaleNo",
                     quantiles: dict[str, float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Per key, approximate quantiles of the non-null values (rank error about n/accuracy)."""
    quantiles = quantiles or {"p50": 0.5, "p90": 0.9}
    names = list(quantiles)
    sketch = F.percentile_approx(F.col(quoted(field)), [quantiles[n] for n in names], accuracy)
    out = df.groupBy(F.col(quoted(key))).agg(sketch.alias("__q"))
    dtype = df.schema[field].dataType
    return out.select(F.col(quoted(key)), *[F.col("__q")[i].cast(dtype).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, field: str = "ID", share: float = 0.01, name: str = "est_docs") -> DataFrame:
    """Non-null values holding at least ``share`` of all rows, with their row counts.

    The total row count is a scalar subquery, so the threshold is applied
    without a join or a round trip through the driver.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(quoted(field)).isNotNull()).groupBy(F.col(quoted(field))).agg(
        F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(share) * total)


def hash_sample(df: DataFrame, fraction: float, seed: int, key: str = "_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by hashing its key."""
    bits = F.xxhash64(F.lit(seed), F.col(quoted(key))).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))
    return df.where(bits < F.lit(int(fraction * (1 << _HASH_BITS))))
