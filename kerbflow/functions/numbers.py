"""Column expressions for validating, parsing and formatting numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casting also accepts Java literals such as "1d", "1f" and "0x1p3". These letters identify them.
_JAVA_ONLY_LETTERS = "[dDfFxX]"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Return false for NaN and infinity, and null for null."""
    return F.abs(number) <= sys.float_info.max


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null for invalid or non-finite values."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & ~text.rlike(_JAVA_ONLY_LETTERS), number)


def two_decimals(number: Column) -> Column:
    """Format with two decimal places and no thousands separator, rounding the exact binary value half to even."""
    return F.translate(F.format_number(number, 2), ",", "")
