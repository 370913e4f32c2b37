"""Column expressions for cleaning text fields.

All functions take and return ``Column`` objects built from built-in Spark SQL
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxcollate.rules import NULL_TOKENS

# Characters a fixed-width reader strips from both ends of a field.
FIELD_PAD_CHARS = " \t\r\n"

# White space removed by a Python-style ``strip()``: ASCII white space, the
# information separators and the Unicode space characters found in Latin-1
# and general text.
_WS_CLASS = (
    r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
    r"\x{205f}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_field(c: Column | str, chars: str = FIELD_PAD_CHARS) -> Column:
    """Strip the given characters from both ends (default: space, tab, CR, LF).

    For the default set, spaces are removed with the fast built-in ``trim``
    and the general character-set trim runs only when a tab, CR or LF is
    left at either end.
    """
    c = _col(c)
    if chars != FIELD_PAD_CHARS:
        return F.btrim(c, F.lit(chars))
    t = F.trim(c)
    others = [ch for ch in FIELD_PAD_CHARS if ch != " "]
    edge = F.substring(t, 1, 1).isin(*others) | F.substring(t, -1, 1).isin(*others)
    return F.when(edge, F.btrim(c, F.lit(chars))).otherwise(t)


def has_other_pads(c: Column | str) -> Column:
    """True when the text holds a tab, CR or LF anywhere; the fast ``trim`` leaves those."""
    c = _col(c)
    return c.contains("\t") | c.contains("\r") | c.contains("\n")


def rtrim_rest(c: Column | str) -> Column:
    """Strip the end of a text that has no spaces there: it may end in a tab, CR or LF."""
    c = _col(c)
    more = c.endswith("\t") | c.endswith("\r") | c.endswith("\n")
    return F.when(more, F.rtrim(c, F.lit(FIELD_PAD_CHARS))).otherwise(c)


def null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Turn missing-value tokens (and the empty string) into SQL NULL."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def clean_field(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trim padding, then map blank and missing-value tokens to NULL."""
    return null_tokens(trim_field(c), tokens)


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of every kind, like Python's ``str.strip()``.

    Text that begins and ends with a visible ASCII character, as nearly all does, skips the
    search for white space, which tests every character.
    """
    c = _col(c)
    visible = F.ascii(F.substring(c, 1, 1)).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126)
    return F.when(visible, c).otherwise(F.regexp_replace(c, rf"^{_WS_CLASS}+|{_WS_CLASS}+$", ""))


def rstrip_ws(c: Column | str) -> Column:
    """Remove trailing white space of every kind."""
    return F.regexp_replace(_col(c), rf"{_WS_CLASS}+$", "")


def zfill(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters, never truncating.

    A leading ``+`` or ``-`` stays in front of the zeros, as with Python's
    ``str.zfill``. NULL stays NULL.
    """
    c = _col(c)
    size = F.greatest(F.length(c), F.lit(width))
    signed = F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, 1 << 30), size - 1, "0"))
    return F.when(F.substring(c, 1, 1).isin("+", "-"), signed).otherwise(F.lpad(c, size, "0"))


def first_word(c: Column | str) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(_col(c), " ", 1)


DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number: sign, digits, point, exponent."""
    c = _col(c)
    return c.isNotNull() & c.rlike(DECIMAL_NUMBER)


def as_double(c: Column | str) -> Column:
    """Read decimal text as a double; NULL for NULL or non-numeric text."""
    c = _col(c)
    t = strip_ws(c)
    return F.when(is_decimal_number(t), t.try_cast("double"))
