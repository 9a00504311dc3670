"""Column-level helpers shared by the operators."""

from shopfunnel.functions.numeric import (
    clean_double,
    dec_ratio,
    floor_div,
    int_ratio,
    money,
    round_dec,
    tenths,
)

__all__ = [
    "clean_double",
    "dec_ratio",
    "floor_div",
    "int_ratio",
    "money",
    "round_dec",
    "tenths",
]
