"""Column expressions for parsing, rounding and summing numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import is_full_match

# Well above the floating-point error of a few operations and well below any real difference between two ratios.
_TIE_TOLERANCE = 1e-9


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows 64 bits."""
    return F.when(is_full_match(text, r"[+-]?\d+"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number (optional sign, fraction and exponent) as a double, or return null.

    A plain cast would also accept ``12d``, ``NaN`` and hexadecimal notation.
    """
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?")
        & is_finite(number),
        number,
    )


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def to_thousandths(ratio: Column) -> Column:
    """Convert a non-negative ratio to integer thousandths, rounding half up with a floating-point tolerance."""
    return F.floor(ratio * 1000 + (0.5 + _TIE_TOLERANCE))


def round_ratio(ratio: Column) -> Column:
    """Round a non-negative ratio half up to three decimal places."""
    return to_thousandths(ratio) / 1000


def round_money(amount: Column) -> Column:
    """Round an amount half up to cents, first rounding away floating-point error."""
    return F.round(F.round(amount, 8), 2)


def sum_money(amount: Column) -> Column:
    """Sum double amounts, returning 0 if there are none.

    Uses decimal arithmetic so the result is independent of row order, falling back to doubles if an amount is too large.
    """
    decimal_sum = F.try_sum(amount.try_cast("decimal(28,8)")).cast("double")
    return F.coalesce(
        F.when(F.max(F.abs(amount)) < 1e19, decimal_sum), F.sum(amount), F.lit(0.0)
    )


def score_to_band(
    score: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest threshold that the score meets, or ``default`` if it meets none."""
    sorted_labels = sorted(thresholds, key=thresholds.__getitem__, reverse=True)
    return F.coalesce(
        *(F.when(score >= thresholds[label], label) for label in sorted_labels),
        F.lit(default),
    )
