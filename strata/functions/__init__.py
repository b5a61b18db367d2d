"""Column expressions: text rules, strict date-time parsing and salting."""

from strata.functions.salt import cast_int, hash_bucket, hash_key, positive_mod, random_scaled
from strata.functions.text import (
    TEXT_RULES,
    apply_rule,
    check_rules,
    lower_text,
    title_text,
    trim_spaces,
    upper_text,
)
from strata.functions.time import (
    day_of,
    is_bad_wallclock,
    midnight,
    month_of,
    parse_wallclock,
    wallclock_literal,
    wallclock_text_at_or_after,
)

__all__ = [
    "TEXT_RULES",
    "apply_rule",
    "cast_int",
    "check_rules",
    "day_of",
    "hash_bucket",
    "hash_key",
    "is_bad_wallclock",
    "lower_text",
    "midnight",
    "month_of",
    "parse_wallclock",
    "positive_mod",
    "random_scaled",
    "title_text",
    "trim_spaces",
    "upper_text",
    "wallclock_literal",
    "wallclock_text_at_or_after",
]
