"""Text standardisation expressions.

All rules run JVM-side as built-in Spark expressions, so they stay inside
whole-stage code generation. Trimming removes only the space character
U+0020 at both ends; tabs, no-break spaces and inner spaces are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 from both ends; NULL stays NULL, all spaces give ''."""
    return F.btrim(_col(c), F.lit(" "))


def lower_text(c: Column | str) -> Column:
    """Full Unicode lower case."""
    return F.lower(_col(c))


def upper_text(c: Column | str) -> Column:
    """Full Unicode upper case (for example 'ß' becomes 'SS')."""
    return F.upper(_col(c))


def title_text(c: Column | str) -> Column:
    """Lower-case everything, then upper-case the first character and every
    character that follows a space. Hyphens, apostrophes and tabs start no word."""
    return F.initcap(_col(c))


# Rule names accepted by table specs: each trims first, then maps case.
TEXT_RULES: dict[str, Callable[[Column], Column]] = {
    "lower": lambda c: lower_text(trim_spaces(c)),
    "upper": lambda c: upper_text(trim_spaces(c)),
    "title": lambda c: title_text(trim_spaces(c)),
}


def check_rules(rules: dict[str, str]) -> None:
    """Raise ValueError if any rule name is unknown."""
    unknown = {col: rule for col, rule in rules.items() if rule not in TEXT_RULES}
    if unknown:
        raise ValueError(
            f"unknown text rule(s) {unknown}; known rules are {sorted(TEXT_RULES)}"
        )


def apply_rule(c: Column | str, rule: str) -> Column:
    """Expression for one named rule applied to a column."""
    check_rules({str(c): rule})
    return TEXT_RULES[rule](_col(c))
