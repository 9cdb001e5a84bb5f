"""Arbitrary-precision handling of numeric strings, with no float conversion or loss of precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shardwake.functions.binding import let

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?"


def is_number(text: Column) -> Column:
    """Return whether the text is a decimal number, optionally with an exponent of up to three digits."""
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def parse_number(text: Column) -> Column:
    """Parse a valid numeric string into ``struct<sign, digits, point>``, representing ``sign * 0.digits * 10^point``.

    ``digits`` has no leading or trailing zeros, so equal values produce equal structs.
    """
    mantissa = F.substring_index(F.substring_index(text, "e", 1), "E", 1)
    exponent = F.when(mantissa == text, 0).otherwise(
        F.substr(text, F.length(mantissa) + 2).cast("int")
    )
    n_fraction_digits = F.greatest(
        F.length(mantissa) - F.length(F.substring_index(mantissa, ".", 1)) - 1, F.lit(0)
    )
    significant = F.replace(F.ltrim(mantissa, F.lit("+-0.")), F.lit("."))
    is_zero = significant == ""
    return F.struct(
        F.when(is_zero, 0).when(text.startswith("-"), -1).otherwise(1).alias("sign"),
        F.rtrim(significant, F.lit("0")).alias("digits"),
        F.when(is_zero, 0)
        .otherwise(F.length(significant) - n_fraction_digits + exponent)
        .alias("point"),
    )


def count_integer_digits(number: Column) -> Column:
    """Count the digits a parsed number needs before the decimal point."""
    return F.greatest(number["point"], F.lit(0))


def scale(number: Column) -> Column:
    """Count the digits a parsed number needs after the decimal point."""
    return F.greatest(F.length(number["digits"]) - number["point"], F.lit(0))


def plain_text(number: Column) -> Column:
    """Format a parsed number without an exponent or any redundant sign, zeros or decimal point."""
    digits, point = number["digits"], number["point"]
    magnitude = (
        F.when(digits == "", "0")
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .otherwise(
            F.concat(F.left(digits, point), F.lit("."), F.substr(digits, point + 1))
        )
    )
    return F.concat(F.when(number["sign"] < 0, "-").otherwise(""), magnitude)


def sort_key(number: Column) -> Column:
    """Build a struct that sorts parsed numbers in numeric order."""
    nines_complement = F.concat(
        F.translate(number["digits"], "0123456789", "9876543210"), F.lit("~")
    )
    return F.struct(
        number["sign"].alias("sign"),
        (number["sign"] * number["point"]).alias("magnitude"),
        F.when(number["sign"] < 0, nines_complement)
        .otherwise(number["digits"])
        .alias("digits"),
    )


def to_exact_decimal(number: Column, target: DecimalType) -> Column:
    """Cast a parsed number to ``target``; null if the cast would overflow or round."""
    fits = (count_integer_digits(number) <= target.precision - target.scale) & (
        scale(number) <= target.scale
    )
    return F.when(fits, plain_text(number).cast(target))


def parse_exact_decimal(text: Column, target: DecimalType) -> Column:
    """Parse a string as ``target``; null if it is not a number or the cast would overflow or round."""
    int_digits = target.precision - target.scale
    frac_digits = target.scale
    can_cast_directly = text.rlike(
        rf"\A[+-]?(?=\.?[0-9])[0-9]{{0,{int_digits}}}(?:\.[0-9]{{0,{frac_digits}}})?\z"
    )
    normalized = let(
        parse_number(text), lambda number: to_exact_decimal(number, target)
    )
    return F.when(can_cast_directly, text.cast(target)).when(
        is_number(text), normalized
    )
