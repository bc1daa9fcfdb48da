"""Loading the inputs every plan starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators.joins import to_stocks
from stocklens.sources.tables import read_listings, read_prices


def load_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stocks table: every price row paired with every listing of the same ticker."""
    return to_stocks(read_prices(spark, data_dir), read_listings(spark, data_dir))
