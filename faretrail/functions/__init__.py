"""Column expressions: id parsing, order-independent means and time bounds."""

from faretrail.functions.cells import (
    decode_hex_cell,
    parse_decimal_cell,
    parse_taxi_id_strict,
)
from faretrail.functions.periods import period_condition, time_literal
from faretrail.functions.stats import exact_mean, exact_sum, rounded_exact_mean

__all__ = [
    "decode_hex_cell",
    "parse_decimal_cell",
    "parse_taxi_id_strict",
    "period_condition",
    "time_literal",
    "exact_mean",
    "exact_sum",
    "rounded_exact_mean",
]
