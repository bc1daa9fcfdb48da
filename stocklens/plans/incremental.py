"""Keeping a stored yearly statistics table current as price rows keep arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import incremental as inc
from stocklens.operators.joins import to_stocks
from stocklens.session import checkpointed, new_work_path
from stocklens.sources.tables import read_listings, read_prices
from stocklens.streaming.tables import last_commit, write_commit


class YearlyStatsStore:
    """A stored table of yearly statistics under ``root``, kept as mergeable state.

    The state of each year lies in a folder of its own for each version. A run reads only the
    price rows received after the last committed run and writes new versions of the years
    that they touch; the commit record is written last. It names the version of every year
    and the latest ``received_at`` processed. A run stopped midway leaves no commit, and
    running again rewrites the same versions from the same inputs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state(self, versions: dict[str, int]) -> DataFrame:
        """The state of the given years in the given versions."""
        if not versions:
            return self.spark.createDataFrame([], inc.STATE_SCHEMA)
        paths = [f"{self.root}/state/year={y}/version={v}" for y, v in versions.items()]
        return self.spark.read.option("basePath", f"{self.root}/state").parquet(*paths).drop("version")

    def stats(self) -> DataFrame:
        commit = last_commit(self.spark, self.root)
        if commit is None:
            raise ValueError("no run has been committed yet")
        return inc.stats_of_state(self._state(commit["years"]))

    def run(self, prices: DataFrame, listings: DataFrame,
            received_before: dt.datetime | None = None) -> DataFrame:
        """Process the rows received since the last run (and before ``received_before``)."""
        commit = last_commit(self.spark, self.root) or {"batch": 0, "through": None, "years": {}}
        version = commit["batch"] + 1
        new_rows = prices
        # The bound is a constant timestamp, so the scan skips files of earlier arrivals.
        if commit["through"] is not None:
            arrived, through = F.col("received_at"), F.timestamp_micros(F.lit(commit["through"]))
            # Rows may still arrive with the last processed instant: only those that were
            # stored with the commit have been counted.
            counted = self.spark.read.parquet(f"{self.root}/last_instant/v{commit['batch']}")
            new_rows = prices.where(arrived > through).unionByName(
                prices.where(arrived == through).exceptAll(counted.select(*prices.columns)))
        if received_before is not None:
            new_rows = new_rows.where(F.col("received_at") < F.lit(received_before))
        through = new_rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if through is None:
            through = commit["through"]
        delta = checkpointed(inc.partial_state(to_stocks(new_rows, listings)))
        touched = [str(r.year) for r in delta.select("year").distinct().collect()]
        old = self._state({y: v for y, v in commit["years"].items() if y in touched})
        (inc.merge_states(old, delta).withColumn("version", F.lit(version))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "version").parquet(f"{self.root}/state"))
        prices.where(F.col("received_at") == F.timestamp_micros(F.lit(through))).write.mode(
            "overwrite").parquet(f"{self.root}/last_instant/v{version}")
        write_commit(self.spark, self.root, {
            "batch": version, "through": through,
            "years": commit["years"] | dict.fromkeys(touched, version)})
        return self.stats()


# First run of the two-run check: rows received before this instant.
FIRST_RUN_BEFORE = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)


def incremental_yearly_stats(spark: SparkSession, data_dir: str,
                             root: str | None = None) -> DataFrame:
    """Two runs of the stored statistics table: rows received before 2012, then the rest."""
    store = YearlyStatsStore(spark, root or new_work_path(spark, "yearly-stats-store"))
    prices, listings = read_prices(spark, data_dir), read_listings(spark, data_dir)
    store.run(prices, listings, FIRST_RUN_BEFORE)
    return store.run(prices, listings)
