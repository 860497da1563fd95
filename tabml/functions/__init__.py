"""Column expressions shared by the operators; all are Spark built-ins, so they stay in codegen."""

from tabml.functions.columns import (
    keyed_uniform,
    keyed_bucket,
    trunc_seconds,
    is_usable_number,
    parse_int_strict,
    parse_float_strict,
    relative_error_sum,
)

__all__ = [
    "keyed_uniform",
    "keyed_bucket",
    "trunc_seconds",
    "is_usable_number",
    "parse_int_strict",
    "parse_float_strict",
    "relative_error_sum",
]
