"""Column expressions shared by the operators."""

from funnelkit.functions.parsing import (
    parse_decimal,
    parse_timestamp,
    parse_whole_number,
    strip_spaces,
)
from funnelkit.functions.numeric import (
    exact_sum,
    non_negative,
    ratio,
    round_half_even,
)

__all__ = [
    "exact_sum",
    "non_negative",
    "parse_decimal",
    "parse_timestamp",
    "parse_whole_number",
    "ratio",
    "round_half_even",
    "strip_spaces",
]
