"""Column expressions shared by the operators; all run inside the JVM."""

from tradewind.functions.scalars import (
    MISSING_MARKERS,
    ratio,
    mean_of,
    month_label,
    percent_rounded,
    whole_days_between,
)

__all__ = [
    "MISSING_MARKERS",
    "ratio",
    "mean_of",
    "month_label",
    "percent_rounded",
    "whole_days_between",
]
