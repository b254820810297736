"""Column expressions: dates and hours, money, masking, ages, shares and tokens."""

from storepulse.functions.columns import (
    age_years,
    alert_id,
    cents,
    epoch_ms,
    exact_money_sum,
    mask_phone,
    parse_datetime_text,
    parse_day,
    percent,
    round_half_up,
    round_tenth,
    text_date,
    text_hour,
    to_amount,
    to_int,
    tokens,
    utc_date,
    utc_hour,
)

__all__ = [
    "age_years",
    "alert_id",
    "cents",
    "epoch_ms",
    "exact_money_sum",
    "mask_phone",
    "parse_datetime_text",
    "parse_day",
    "percent",
    "round_half_up",
    "round_tenth",
    "text_date",
    "text_hour",
    "to_amount",
    "to_int",
    "tokens",
    "utc_date",
    "utc_hour",
]
