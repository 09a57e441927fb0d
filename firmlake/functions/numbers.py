"""Parse numeric strings. Invalid input yields null and never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, translate, trim, when

MONEY_TYPE = "decimal(18,2)"

# Spark's casts also accept tabs, "NaN", "1d" and hexadecimal, so validate the format first.
_DIGITS = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *{_DIGITS} *\z"
_SCIENTIFIC_NUMBER = rf"\A *{_DIGITS}(?:[eE][+-]?[0-9]+)? *\z"


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing spaces and a sign; truncate fractions (``12.7`` to 12)."""
    integer_part = substring_index(trim(text), ".", 1)
    value = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )
    return when(text.rlike(_PLAIN_NUMBER), value)


def to_float(text: Column) -> Column:
    """Parse to the nearest 32-bit float, allowing a sign, decimal point and exponent."""
    # Adding zero normalises -0.0 to 0.0, so that equal amounts have equal strings and hashes.
    return when(
        text.rlike(_SCIENTIFIC_NUMBER), text.try_cast("float") + lit(0).cast("float")
    )


def to_money(text: Column) -> Column:
    """Parse a decimal, rounding to cents half away from zero; null if over 16 integer digits."""
    # Check the magnitude first: the decimal cast would expand every zero of an extreme exponent.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 0.001, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, text.try_cast(MONEY_TYPE)
    )
    return when(text.rlike(_SCIENTIFIC_NUMBER), amount)


def with_decimal_point(text: Column) -> Column:
    """Convert ``1.250,50`` to ``1250.50``; leave strings without a comma unchanged."""
    return when(text.contains(","), translate(text, ",.", ".")).otherwise(text)
