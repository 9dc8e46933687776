"""Generic table operators used across the jobs.

* :func:`bounded_broadcast` -- broadcast a side only after proving its size.
* :func:`checkpointed` -- save a small derived result once under the shared
  checkpoint folder.
* :func:`latest_version` -- rows at their key's highest version (ties kept).
* :func:`with_net_totals` -- group count and net/positive/penny/negative sums.
* :func:`update_matched` -- update rows whose key is in a match set, pass the
  others through unchanged (the snapshot form of ``MERGE ... WHEN MATCHED``).
* :func:`rate_ranges` -- one value or ``"min to max"`` per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The check runs a ``limit(max_rows + 1).count()`` job, so it is meant for
    configuration-sized inputs (rules, calendars, code tables) whose size is
    bounded by design but not by the type system.  Above the bound the caller's
    join falls back to Spark's own strategy (a shuffled join, or AQE's own
    size-checked broadcast at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder.

    For small results derived from large inputs (the rule-matched attribute
    combinations of the journal): the size check before a broadcast and the
    join itself then read the saved rows instead of recomputing them from the
    large input, and the lineage is cut there, so a lost executor never
    re-runs the scan behind it.  The folder is ``spark.checkpoint.dir``.
    """
    from ledgerflow.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows whose ``version`` is the maximum of their key group.

    Ties at the maximum are all kept.  Rows with a NULL key or version are
    dropped (they can equal no maximum).  One shuffle on ``keys``; the window
    needs no ordering, only the group maximum.
    """
    not_null = F.col(version).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    w = Window.partitionBy(*keys)
    return (df.filter(not_null)
            .withColumn("_max_version", F.max(version).over(w))
            .filter(F.col(version) == F.col("_max_version"))
            .drop("_max_version"))


PENNY = Decimal("0.01")


def net_total_columns(amount: str) -> dict[str, Column]:
    """Aggregates of a group's amounts: rows, net, positive, penny, negative."""
    a = F.col(amount)
    penny = F.lit(PENNY)
    return {
        "rows": F.count(F.lit(1)),
        "net": F.sum(a),
        "positive": F.sum(F.when(a > penny, a).otherwise(F.lit(0))),
        "penny": F.sum(F.when(a == penny, a).otherwise(F.lit(0))),
        "negative": F.sum(F.when(a < 0, a).otherwise(F.lit(0))),
    }


def with_net_totals(df: DataFrame, keys: Sequence[str], amount: str,
                    drop_net_zero: bool = True) -> DataFrame:
    """Adds each row's group totals over ``keys`` and drops net-zero groups.

    NULL key values form a group like any other (window partitioning is
    null-safe).  Totals: ``group_rows``, ``group_net``, ``group_positive``
    (amounts above 0.01), ``group_penny`` (exactly 0.01) and
    ``group_negative`` (below 0).
    """
    w = Window.partitionBy(*keys)
    out = df
    for name, agg in net_total_columns(amount).items():
        out = out.withColumn(f"group_{name}", agg.over(w))
    if drop_net_zero:
        out = out.filter(F.col("group_net") != 0)
    return out


def update_matched(target: DataFrame, matched_keys: DataFrame, on: Sequence[str],
                   assignments: Mapping[str, Column]) -> DataFrame:
    """Apply ``assignments`` to target rows whose ``on`` key is in ``matched_keys``.

    Every target row appears exactly once: the keys are de-duplicated before
    the left join, so a row matched by several source rows is updated once.
    Assignments may refer to the row's old values.  Column order is kept.
    """
    flag = "_matched"
    keys = matched_keys.select(*on).dropDuplicates().withColumn(flag, F.lit(True))
    joined = target.join(keys, list(on), "left")
    hit = F.coalesce(F.col(flag), F.lit(False))
    cols = [
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in target.columns
    ]
    return joined.select(*cols)


def rate_ranges(df: DataFrame, keys: Sequence[str], price: str, out: str = "rate") -> DataFrame:
    """One row per group with ``out`` = the value, or ``"min to max"`` when they differ."""
    agg = df.groupBy(*keys).agg(F.min(price).alias("_lo"), F.max(price).alias("_hi"))
    lo = number_text(F.col("_lo"))
    hi = number_text(F.col("_hi"))
    text = F.when(F.col("_lo") == F.col("_hi"), lo).otherwise(F.concat_ws(" to ", lo, hi))
    return agg.select(*keys, text.alias(out), F.col("_lo").alias("min_" + price),
                      F.col("_hi").alias("max_" + price))


def number_text(col: Column) -> Column:
    """Decimal as text the way the pricing reports print numbers.

    No trailing zeros and no leading zero before the point: ``120``,
    ``1296.24``, ``.5``, ``-.25``.
    """
    text = col.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.regexp_replace(trimmed, r"^(-?)0\.", "$1.")
