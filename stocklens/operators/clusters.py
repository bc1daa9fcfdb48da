"""Clustering stocks by the shape of their yearly changes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.session import checkpointed


def scaled_change(percent: Column) -> Column:
    """A yearly change on a signed logarithmic scale.

    One extreme year does not decide a stock's cluster on its own, yet any two different
    changes stay different.
    """
    return F.signum(percent) * F.log1p(F.abs(percent) / 100)


def trend_clusters(changes: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """``(ticker, cluster, n_years)``: k-means over per-ticker vectors of rounded yearly
    changes, one dimension per calendar year, with missing years as 0.

    The year list is the distinct years of ``changes`` (bounded by the calendar); the
    vectors are built by a pivot and the model is fitted with distributed k-means. Without
    changes there are no rows.
    """
    changes = checkpointed(changes)
    years = sorted(r[0] for r in changes.select("year").distinct().collect())
    if not years:  # k-means needs a dimension
        return changes.select("ticker", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("n_years"))
    wide = (
        changes.groupBy("ticker").pivot("year", years).agg(F.first(scaled_change(F.col("c"))))
        .fillna(0.0)
    )
    counts = changes.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_years"))
    vectors = VectorAssembler(inputCols=[str(y) for y in years], outputCol="features") \
        .transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return (
        model.transform(vectors).select("ticker", F.col("cluster").cast("int").alias("cluster"))
        .join(counts, "ticker")
    )


def cluster_profile(clusters: DataFrame, changes: DataFrame) -> DataFrame:
    """``(cluster, size, year, n_changes, mean_change)``: each cluster's number of stocks and,
    for every year with changes among them, how many there are and their mean in percent."""
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    years = changes.join(clusters.select("ticker", "cluster"), "ticker").groupBy(
        "cluster", "year").agg(F.count("c").alias("n_changes"), F.avg("c").alias("mean_change"))
    return years.join(sizes, "cluster").select(
        "cluster", "size", "year", "n_changes", "mean_change")
