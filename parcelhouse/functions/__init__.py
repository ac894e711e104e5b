"""Shared column expressions: decimal ratios and means, elapsed times, strict time parsing."""

from parcelhouse.functions.expressions import (
    count_where,
    delivered,
    elapsed,
    exact_ratio,
    month_text,
    parse_timestamp_text,
    percent,
    ratio,
    rounded_mean,
    share_of_total,
    timestamp_text_is_valid,
)

__all__ = [
    "count_where",
    "delivered",
    "elapsed",
    "exact_ratio",
    "month_text",
    "parse_timestamp_text",
    "percent",
    "ratio",
    "rounded_mean",
    "share_of_total",
    "timestamp_text_is_valid",
]
