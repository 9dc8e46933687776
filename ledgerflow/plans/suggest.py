"""Suggesting a GL physical account for journal lines that no rule matches.

Lines the rules do assign are the training data.  For a line with no rule,
the suggestion is the account most often assigned to lines sharing its
attributes, backing off from the most specific attribute set to the logical
account alone until one has been seen.  Every level is a partial aggregate
(count per attribute set and account, then the most frequent account per
attribute set), so a hot attribute set never gathers its lines in one task,
and each unmatched line meets at most one row per level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.common import bounded_broadcast, checkpointed
from ledgerflow.operators.rules import MAX_BROADCAST_RULES, RULE_COLUMNS, rule_matches, weighted_rules
from ledgerflow.plans.gl import DEFAULT_AS_OF, assigned_lines, journal_lines

# Attribute sets, most specific first.
LEVELS: tuple[tuple[str, ...], ...] = (
    ("logical_acnt", "acnt_type", "acnt_sub_type", "charging_type", "product_type", "reason_code"),
    ("logical_acnt", "acnt_type", "acnt_sub_type", "charging_type", "product_type"),
    ("logical_acnt", "acnt_type", "acnt_sub_type"),
    ("logical_acnt", "acnt_type"),
    ("logical_acnt",),
)


def account_frequencies(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per attribute set: the most frequent account, its count and its share of the set's lines."""
    by_account = counts.groupBy(*keys, "account").agg(F.sum("n").alias("n"))
    best = by_account.groupBy(*keys).agg(
        F.max(F.struct("n", F.col("account"))).alias("_top"), F.sum("n").alias("_total"))
    return best.select(*keys, F.col("_top.account").alias("account"), F.col("_top.n").alias("support"),
                       (F.col("_top.n") / F.col("_total")).alias("confidence"))


def suggest_accounts(training: DataFrame, lines: DataFrame, levels=LEVELS) -> DataFrame:
    """``lines`` with ``suggested_account``, ``support``, ``confidence`` and the ``level`` used (0 = most specific)."""
    # The training lines are counted once, at the most specific level; the others add those counts up.
    counts = checkpointed(training.groupBy(*levels[0], "account").agg(F.count(F.lit(1)).alias("n")))
    out = lines
    for i, keys in enumerate(levels):
        freq = account_frequencies(counts, keys)
        renamed = freq.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys],
                              F.col("account").alias(f"_a{i}"), F.col("support").alias(f"_s{i}"),
                              F.col("confidence").alias(f"_c{i}"))
        cond = None
        for k in keys:
            e = out[k].eqNullSafe(renamed[f"_k{i}_{k}"])
            cond = e if cond is None else cond & e
        out = out.join(renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
    n = len(levels)

    def pick(prefix: str):
        return F.coalesce(*[F.col(f"{prefix}{i}") for i in range(n)])

    level = F.coalesce(*[F.when(F.col(f"_a{i}").isNotNull(), F.lit(i)) for i in range(n)])
    return out.select(*lines.columns, pick("_a").alias("suggested_account"),
                      pick("_s").alias("support"), pick("_c").alias("confidence"), level.alias("level"))


def training_lines(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule-assigned journal lines with their account (tied rules each count)."""
    return assigned_lines(t, None, None, as_of).withColumnRenamed("r_gl_physical_acnt", "account")


def gl_account_suggestion(t: Mapping[str, DataFrame], start="2024-10-01", end="2024-10-31",
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unmatched journal lines in a date range with a suggested physical account."""
    lines = journal_lines(t["journal"], start, end)
    rules = weighted_rules(t["gl_rules"], t["gl_priorities"], as_of)
    r = rules.select(*[F.col(c).alias(f"r_{c}") for c in RULE_COLUMNS])
    unmatched = lines.join(bounded_broadcast(r, MAX_BROADCAST_RULES), rule_matches(rule_prefix="r_"), "left_anti")
    unmatched = unmatched.select("journal_id", "je_date", "account_id", *LEVELS[0],
                                 F.col("activity_amt").cast("decimal(19,4)").alias("activity_amt")) \
        .dropDuplicates(["journal_id"])
    return suggest_accounts(training_lines(t, as_of), unmatched)
