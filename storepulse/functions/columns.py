"""Column expressions shared by the jobs.

Every helper returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call Python
per row. Date and hour helpers work on epoch milliseconds with integer
arithmetic, so their results are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# Tokens of product names: each Han character on its own, and each maximal
# run of other letters or digits (Java regular-expression syntax).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Creation times as the shop database writes them.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (independent of the session zone)."""
    return F.unix_millis(_col(ts))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Two-digit UTC hour ('00'..'23') of epoch milliseconds."""
    hour = F.pmod(F.floor(_col(ms) / F.lit(MS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day_start_ms(d: Column | str) -> Column:
    """Epoch milliseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MS_PER_DAY)


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_amount(text: Column | str) -> Column:
    """A trimmed plain decimal number as a double; anything else is null."""
    t = trim_space(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def to_int(text: Column | str) -> Column:
    """A trimmed whole number as an int; anything else is null."""
    t = trim_space(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def cents(amount: Column | str) -> Column:
    """An amount rounded half up to cents, as an exact decimal; null from 26 digits before the point on."""
    return _col(amount).try_cast("decimal(28,2)")


def exact_money_sum(amount: Column | str) -> Column:
    """Sum of amounts rounded to cents, exact, then given as a double.

    Summing decimals makes the result independent of row order and of how
    the rows are partitioned; a group without amounts stays null.
    """
    return F.sum(cents(amount)).cast("double")


def parse_datetime_text(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a UTC instant; invalid text gives null."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.when(t.rlike(DATETIME_TEXT), parsed)


def text_date(text: Column | str) -> Column:
    """Date part of a valid 'yyyy-MM-dd HH:mm:ss' text, without zone change."""
    t = _col(text)
    return F.when(parse_datetime_text(t).isNotNull(), F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def text_hour(text: Column | str) -> Column:
    """Two-digit hour of a valid 'yyyy-MM-dd HH:mm:ss' text."""
    t = _col(text)
    return F.when(parse_datetime_text(t).isNotNull(), F.substring(t, 12, 2))


def parse_day(text: Column | str) -> Column:
    """A strict 'yyyy-MM-dd' date; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def mask_phone(tel: Column | str) -> Column:
    """Seven asterisks, then the number from its 8th character; null stays null."""
    t = _col(tel)
    return F.when(t.isNotNull(), F.concat(F.lit("*******"), F.substring(t, 8, 1 << 20)))


def age_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole days from birthday to as_of divided by 365, truncated; 0 if unknown."""
    days = F.datediff(_col(as_of), _col(birthday))
    return F.coalesce((days / F.lit(365)).cast("int"), F.lit(0))


def alert_id(mid: Column | str, ms: Column | str) -> Column:
    """Device id, a hyphen and the epoch minute of a time in epoch ms."""
    minute = F.floor(_col(ms) / F.lit(MS_PER_MINUTE))
    return F.concat(_col(mid), F.lit("-"), minute.cast("string"))


def percent(n: Column | str, total: Column | str) -> Column:
    """Share rounded half up to one decimal: floor(n * 1000 / total + 0.5) / 10; 0 for no total."""
    ratio = F.try_divide(_col(n).cast("double") * F.lit(1000.0), _col(total).cast("double"))
    return F.coalesce(F.floor(ratio + F.lit(0.5)), F.lit(0)).cast("double") / F.lit(10.0)


def round_tenth(x: Column | str) -> Column:
    """Round half up to one decimal."""
    return F.floor(_col(x) * F.lit(10.0) + F.lit(0.5)).cast("double") / F.lit(10.0)


def tokens(text: Column | str) -> Column:
    """Search tokens: lower-cased Han characters singly and runs of other letters or digits."""
    t = F.lower(_col(text))
    return F.coalesce(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def round_half_up(x: Column | str, places: int) -> Column:
    """Round half up to a number of decimal places, as a double."""
    scale = 10.0**places
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def day_key(instant: Column | str, offset_days: int = 0) -> Column:
    """UTC date of a timestamp, shifted by whole days (the day before is -1)."""
    d = utc_date(epoch_ms(instant))
    return F.date_add(d, offset_days) if offset_days else d


def hours_to_map(hour: Column | str, value: Column | str) -> Column:
    """Aggregate (hour, value) rows into a map from hour to value, hours in order."""
    entries = F.array_sort(F.collect_list(F.struct(_col(hour).alias("key"), _col(value).alias("value"))))
    return F.map_from_entries(entries)


def encode_json(*cols: Column | str) -> Column:
    """A record of the given columns as JSON text."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))
