"""Column expressions used by the operators."""

from quire.functions.numeric import (
    parse_form_number,
    parse_rating,
    pearson,
    round_half_even,
)
from quire.functions.text import (
    contains_ci,
    fold_name,
    review_length,
    review_tokens,
    split_words,
)
from quire.functions.traffic import (
    admin_flag,
    day_start,
    event_ts,
    is_view,
    recent_cutoff,
    signed_in_user,
    url_last_segment,
    utc_date,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "admin_flag",
    "contains_ci",
    "day_start",
    "event_ts",
    "fold_name",
    "is_view",
    "parse_form_number",
    "parse_rating",
    "pearson",
    "recent_cutoff",
    "review_length",
    "review_tokens",
    "round_half_even",
    "signed_in_user",
    "split_words",
    "url_last_segment",
    "utc_date",
    "utc_hour",
    "utc_weekday",
]
