"""Window-function forms of the yearly figures, as SQL jobs write them.

They annotate every daily row instead of folding rows into one, and collapse with a
distinct afterwards. The aggregate forms in :mod:`stocklens.operators.annual` give the
same values with less shuffling; these exist for SQL-style pipelines and to check
that the two agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _ordered(keys: Sequence[str]):
    # Rows without a close or a date sort after every dated close, so they never supply
    # the first value; ties on a date go to the lower close.
    missing = F.col("close").isNull() | F.col("date").isNull()
    return Window.partitionBy(*keys).orderBy(missing, "date", "close")


def with_first_close(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``first_close``: the close of the group's smallest ``(date, close)``."""
    w = _ordered(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dated = F.col("close").isNotNull() & F.col("date").isNotNull()
    return df.withColumn("first_close", F.when(F.first(dated).over(w), F.first("close").over(w)))


def with_last_close(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``last_close``: the close of the group's largest ``(date, close)``, over the
    whole partition (an explicit full frame; the default frame stops at the current row)."""
    dated = F.col("close").isNotNull() & F.col("date").isNotNull()
    w = Window.partitionBy(*keys).orderBy(dated, "date", "close").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn("last_close", F.when(F.last(dated).over(w), F.last("close").over(w)))


def with_period_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the group's ``min_low``, ``max_high`` and ``avg_volume`` to every row."""
    w = Window.partitionBy(*keys)
    return (df.withColumn("min_low", F.min("low").over(w))
            .withColumn("max_high", F.max("high").over(w))
            .withColumn("avg_volume", F.avg("volume").over(w)))


def top_per_group(df: DataFrame, keys: Sequence[str], metric: str, k: int = 1,
                  label: str = "ticker") -> DataFrame:
    """The ``k`` rows with the highest non-null ``metric`` per group, ties to the smallest
    ``label``. Spark limits each window partition to ``k`` rows before sorting it all."""
    w = Window.partitionBy(*keys).orderBy(F.col(metric).desc(), F.col(label))
    return (df.where(F.col(metric).isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= k).drop("_rank"))


def join_leaders(totals: DataFrame, gainers: DataFrame, traded: DataFrame,
                 keys: Sequence[str]) -> DataFrame:
    """Three-way inner join of an industry's totals, top gainer and most traded stock."""
    return totals.join(gainers, list(keys)).join(traded, list(keys))


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` over the given frames registered as temporary views by name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
