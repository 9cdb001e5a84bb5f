"""Convert sequence numbers to and from sortable keys.

A sequence number has up to 40 digits, which exceeds the precision of Spark's numeric types. Zero-padding
it to that width produces a ``seq_key``, whose lexicographic order matches numeric order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_WIDTH = 40
SEQUENCE_PATTERN = f"[0-9]{{1,{KEY_WIDTH}}}"


def is_sequence_number(text: Column) -> Column:
    """Return whether the text consists solely of 1 to 40 ASCII digits; null for null input."""
    return text.rlike(rf"\A{SEQUENCE_PATTERN}\z")


def seq_key(number: Column) -> Column:
    """Zero-pad a sequence number to a sortable key; null if the number is invalid."""
    return F.when(is_sequence_number(number), F.lpad(number, KEY_WIDTH, "0"))


def to_sequence_number(key: Column) -> Column:
    """Convert a key back to a sequence number by stripping leading zeros."""
    return F.regexp_replace(key, r"\A0+(?=[0-9])", "")


def exclusive_lower_bound(key: Column) -> Column:
    """Decrement the key's last character, giving a bound for which ``> bound`` is equivalent to ``>= key``."""
    last_char = F.right(key, F.lit(1))
    return F.concat(F.left(key, F.lit(KEY_WIDTH - 1)), F.char(F.ascii(last_char) - 1))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(r"\A\s*\z")
