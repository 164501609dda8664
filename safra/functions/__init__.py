"""Column expressions shared by the operators (all built-in Spark functions)."""

from safra.functions.numbers import (
    exact_sum,
    parse_decimal,
    parse_whole_number,
    ratio,
    rounded_percent,
    zero_sum,
)
from safra.functions.text import region_of_state, state_of_code, strip_state_suffix, trim_unicode
from safra.functions.formatting import localized_number

__all__ = [
    "exact_sum",
    "localized_number",
    "parse_decimal",
    "parse_whole_number",
    "ratio",
    "region_of_state",
    "rounded_percent",
    "state_of_code",
    "strip_state_suffix",
    "trim_unicode",
    "zero_sum",
]
