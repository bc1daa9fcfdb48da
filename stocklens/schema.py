"""Column names and Spark schemas of the inputs and the shared stocks table."""

from pyspark.sql import types as T

# Raw daily price bars, as delivered by the feed.
PRICE_COLUMNS = [
    "ticker", "open", "close", "adj_close", "low", "high", "volume", "date", "received_at",
]

# Company listings, one row per listing of a ticker.
LISTING_COLUMNS = ["ticker", "exchange", "name", "sector", "industry"]

# The twelve-column stocks table every yearly job reads, in its stored order.
STOCK_COLUMNS = [
    "ticker", "open", "close", "low", "high", "volume", "date", "year",
    "exchange", "name", "sector", "industry",
]

STOCKS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

PRICE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in LISTING_COLUMNS
])

STOCK_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed rows parsed from the delimited stock files: the file position, then the stock columns.
TYPED_LINE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(STOCKS_SCHEMA.fields)
)

YEARLY_STATS_COLUMNS = [
    "ticker", "name", "year", "percent_change", "min_price", "max_price", "avg_volume",
]

INDUSTRY_REPORT_COLUMNS = [
    "sector", "industry", "year", "industry_change_percentage", "max_increment_ticker",
    "increment_percentage", "max_volume_ticker", "max_total_volume",
]
