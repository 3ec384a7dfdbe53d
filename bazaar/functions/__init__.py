"""Column expressions shared by the marts: text, money, ratios, dates, keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.dates import (
    as_date,
    as_timestamp,
    days_between,
    lit_date,
    lit_ts,
    month_start,
    short_day_name,
    week_start,
    year_month,
    years_between,
)
from bazaar.functions.numeric import (
    MONEY,
    cents_to_dollars,
    days_of_supply,
    dec,
    exact_ratio,
    flag,
    money,
    money_mean,
    money_sum,
    round_half_up,
    safe_ratio,
    to_cents,
)
from bazaar.functions.text import (
    clean_label,
    digits_only,
    matched_words,
    snake_label,
    title_case,
    trim_spaces,
    whole_word_pattern,
)


def surrogate_key(*parts: Column, sep: str = "-") -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``sep``.

    Of several parts a NULL counts as a NUL character, so keys that differ only
    in which part is missing stay apart; the key of a single NULL is NULL.
    """
    if len(parts) == 1:
        return F.md5(parts[0].cast("string"))
    return F.md5(F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("\0")) for p in parts]))


__all__ = [
    "MONEY",
    "as_date",
    "as_timestamp",
    "cents_to_dollars",
    "clean_label",
    "days_between",
    "days_of_supply",
    "dec",
    "digits_only",
    "exact_ratio",
    "flag",
    "lit_date",
    "lit_ts",
    "matched_words",
    "money",
    "money_mean",
    "money_sum",
    "month_start",
    "round_half_up",
    "safe_ratio",
    "short_day_name",
    "snake_label",
    "surrogate_key",
    "title_case",
    "to_cents",
    "trim_spaces",
    "week_start",
    "whole_word_pattern",
    "year_month",
    "years_between",
]
