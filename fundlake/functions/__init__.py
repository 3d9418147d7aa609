"""Column helpers shared by the models."""

from fundlake.functions.text import title_case, upper_trim, lower_trim
from fundlake.functions.keys import surrogate_key
from fundlake.functions.dates import year_diff, as_date, as_timestamp_ntz
from fundlake.functions.flags import first_match, pct_or_zero

__all__ = [
    "title_case",
    "upper_trim",
    "lower_trim",
    "surrogate_key",
    "year_diff",
    "as_date",
    "as_timestamp_ntz",
    "first_match",
    "pct_or_zero",
]
