"""Column-level building blocks shared by the operators."""

from dropscope.functions.calendar import (iso_week_label, iso_weekday, next_iso_monday,
                                          previous_iso_week, shift_iso_week)
from dropscope.functions.change import change_ratio, pct_change, round_half_away
from dropscope.functions.frames import null_safe_condition, one_row, semi_join_on

__all__ = [
    "change_ratio", "pct_change", "round_half_away",
    "iso_week_label", "iso_weekday", "next_iso_monday", "previous_iso_week", "shift_iso_week",
    "null_safe_condition", "one_row", "semi_join_on",
]
