"""Column expressions for National Drug Code (NDC) handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxcollate.functions.text import _col, is_decimal_number, zfill

# Digits counted by the nine-digit rule.
_DIGIT_CLASS = "[0-9]"


def segment_to_int(c: Column | str) -> Column:
    """A labeler or product code segment as a whole number (truncated toward zero).

    NULL unless the text is a decimal number; ``1E2`` gives 100, ``12.7`` gives 12.
    """
    c = _col(c)
    return F.when(is_decimal_number(c), c.try_cast("double").try_cast("long"))


def ndc_from_segments(labeler: Column | str, product: Column | str) -> Column:
    """NDC text from integer segments, zero-padded to at least 5 and 4 digits."""
    return F.concat(
        zfill(_col(labeler).cast("string"), 5), zfill(_col(product).cast("string"), 4)
    )


def ndc_from_hyphenated(c: Column | str) -> Column:
    """NDC text from ``labeler-product``: upper-cased, split at the first hyphen,
    halves zero-padded to at least 5 and 4 characters. NULL stays NULL."""
    c = F.upper(_col(c))
    left = F.substring_index(c, "-", 1)
    right = F.substring(c, F.length(left) + 2, F.lit(1 << 30))  # empty without a hyphen
    return F.concat(zfill(left, 5), zfill(right, 4))


def digit_count(c: Column | str) -> Column:
    """Number of digit characters in the text."""
    return F.regexp_count(_col(c), F.lit(_DIGIT_CLASS))


def nine_digit(c: Column | str) -> Column:
    """True for non-null codes holding exactly nine digits (other characters allowed)."""
    c = _col(c)
    return c.isNotNull() & (digit_count(c) == 9)


def strict_nine_digit(c: Column | str) -> Column:
    """True for codes made of exactly nine ASCII digits and nothing else."""
    c = _col(c)
    return c.isNotNull() & c.rlike("^[0-9]{9}$")
