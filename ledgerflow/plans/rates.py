"""Standalone-selling-price work: annual market price ranges per item code and
directory tier, plus default prices of items without a directory.

Inputs are three tables passed in as DataFrames:

* ``cust_items`` -- customer items of an SSP collection: ``pob_productcode``
  (directory), ``pob_dirissuenumber``, ``pob_udac``, ``pob_producttype``,
  ``collection_code``, ``ssp_use_flg``;
* ``tier_prices`` -- monthly list prices by item code, directory and issue:
  ``udac``, ``directory_number`` (NULL for a default price), ``dir_issue``,
  ``list_price``, ``directory_tier``, ``isdeleted``;
* ``schedules`` -- directory issues with their tier: ``directory_code``,
  ``directory_issue_num``, ``directory_tier``, ``isdeleted``.

The range groups by the **schedule's** tier; default prices are reported as
stored, not annualised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.common import number_text, rate_ranges

EXCLUDED_PRODUCT_TYPES = ("O", "V")


def tiered_market_rates(cust_items: DataFrame, tier_prices: DataFrame, schedules: DataFrame,
                        collection: str) -> DataFrame:
    """``key``, ``pob_udac``, ``directory_tier`` and ``rate`` (one value or ``"min to max"``)."""
    items = cust_items.filter(
        (F.col("collection_code") == F.lit(collection)) & (F.col("ssp_use_flg") == 0)
        & ~F.col("pob_producttype").isin(*EXCLUDED_PRODUCT_TYPES)
    ).select("pob_productcode", "pob_dirissuenumber", "pob_udac").distinct()
    prices = tier_prices.filter(F.col("isdeleted") == 0)
    sched = schedules.filter(F.col("isdeleted") == 0).select(
        F.col("directory_code"), F.col("directory_issue_num"), F.col("directory_tier").alias("sched_tier"))
    priced = items.join(prices, (F.col("pob_udac") == F.col("udac"))
                        & (F.col("pob_productcode") == F.col("directory_number"))
                        & (F.col("pob_dirissuenumber") == F.col("dir_issue"))) \
        .join(sched, (F.col("directory_code") == F.col("directory_number"))
              & (F.col("directory_issue_num") == F.col("dir_issue")))
    annual = priced.select("pob_udac", F.col("sched_tier").alias("directory_tier"),
                           (F.col("list_price") * 12).alias("annual_price"))
    ranges = rate_ranges(annual, ["pob_udac", "directory_tier"], "annual_price")
    tiered = ranges.select(
        F.concat_ws("", "pob_udac", "directory_tier").alias("key"), "pob_udac", "directory_tier", "rate")
    defaults = prices.filter(F.col("directory_number").isNull()).select(
        F.concat_ws("", "udac", "directory_tier").alias("key"), F.col("udac").alias("pob_udac"),
        "directory_tier", number_text(F.col("list_price")).alias("rate"))
    return tiered.unionByName(defaults).orderBy("key", "pob_udac")
