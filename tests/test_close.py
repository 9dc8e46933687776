"""What the month-end run and the landed sales feed write."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.sources import Tables


def rows(df):
    return Counter(map(str, df.collect()))


def test_landed_sales_feed_holds_every_row_once_under_its_month(spark, data_root):
    base = f"{data_root}/sf0.001"
    landed = jobs.sales_feed_remote_snapshot(spark, base)
    feed = Tables(spark, base)["sales_txns"]
    assert rows(landed.select(*feed.columns)) == rows(feed)
    assert landed.where(F.col("created_month") != F.date_format("created_date", "yyyy-MM")).isEmpty()
