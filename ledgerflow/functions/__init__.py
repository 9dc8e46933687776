"""Column expressions and parameter arithmetic shared by the jobs."""

from ledgerflow.functions.amounts import signed_amount, side_amount
from ledgerflow.functions.periods import (
    day_after, fiscal_lookback_start, month_bounds, month_end_cutoff,
    month_start, parse_day, this_month_cutoff, ym_text, ymd_text, prior_month_last_day,
    parse_month, in_batch_range, ntz,
)

__all__ = [
    "signed_amount", "side_amount", "day_after", "fiscal_lookback_start",
    "month_bounds", "month_end_cutoff", "month_start", "parse_day",
    "this_month_cutoff", "ym_text", "ymd_text",
    "prior_month_last_day", "parse_month", "in_batch_range", "ntz",
    
]
