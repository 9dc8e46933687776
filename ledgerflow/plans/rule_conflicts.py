"""GL rules that can tie, found from the rules alone."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.common import checkpointed
from ledgerflow.operators.rules import DIMENSIONS, weighted_rules
from ledgerflow.plans.gl import DEFAULT_AS_OF

PATTERN = tuple(d.rule_col for d in DIMENSIONS)


def _all(conditions) -> Column:
    return functools.reduce(Column.__and__, conditions)


def gl_rule_conflicts(t: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairs of accounts between which a journal line can tie, with the pattern of such lines.

    Two rules meet on a line if no attribute asks for two different values.
    The line most likely to show their tie holds the values that either names
    and otherwise values that no rule names: whatever outranks both rules there
    outranks them on every line they share, and then they never tie.
    """
    complete = _all(F.col(c).isNotNull() for c in ("logical_account", "gl_physical_acnt", *PATTERN))
    # Of a rule weighed by several priority rows only the best score can be a line's top score.
    rules = checkpointed(weighted_rules(t["gl_rules"], t["gl_priorities"], as_of).filter(complete)
                         .groupBy("logical_account", *PATTERN, "gl_physical_acnt").agg(F.max("score").alias("score")))
    other = rules.select("logical_account", "score", F.col("gl_physical_acnt").alias("second_account"), *(F.col(c).alias(f"o_{c}") for c in PATTERN))
    meet = _all((F.col(c) == F.col(f"o_{c}")) | (F.col(c) == "*") | (F.col(f"o_{c}") == "*") for c in PATTERN)
    pairs = rules.join(other, ["logical_account", "score"]).filter((F.col("gl_physical_acnt") < F.col("second_account")) & meet).select(
        "logical_account", *(F.when(F.col(c) == "*", F.col(f"o_{c}")).otherwise(F.col(c)).alias(c) for c in PATTERN),
        F.col("gl_physical_acnt").alias("first_account"), "second_account", "score").distinct()
    above = rules.select(F.col("logical_account").alias("r_account"), F.col("score").alias("r_score"), *(F.col(c).alias(f"r_{c}") for c in PATTERN))
    beaten = (F.col("logical_account") == F.col("r_account")) & (F.col("r_score") > F.col("score")) & _all(
        (F.col(f"r_{c}") == "*") | (F.col(f"r_{c}") == F.col(c)) for c in PATTERN)
    return pairs.join(above, beaten, "left_anti").withColumn("score", F.col("score").cast("bigint"))
