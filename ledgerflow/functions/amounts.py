"""Double-entry amounts: a magnitude plus a side becomes one signed decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_amount(amount: Column | str, side: Column | str, debit: str = "DR") -> Column:
    """``+amount`` when ``side`` is exactly ``debit``, ``-amount`` otherwise.

    Any other side, NULL included, counts as a credit -- the convention of the
    billing journal (``cr_dr_ind``).
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    side = F.col(side) if isinstance(side, str) else side
    return F.when(side == F.lit(debit), amount).otherwise(-amount)


def side_amount(amount: Column | str, side: Column | str,
                debit: str = "D", credit: str = "C") -> Column:
    """``+amount`` for ``debit``, ``-amount`` for ``credit``, NULL for other sides.

    The ledger-entry convention (``sxtype``): a side that is neither debit nor
    credit contributes nothing to a sum.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    side = F.col(side) if isinstance(side, str) else side
    return (F.when(side == F.lit(debit), amount)
            .when(side == F.lit(credit), -amount))
