"""Column-level building blocks: text cleaning, drug codes, units."""

from rxcollate.functions.codes import (
    digit_count,
    ndc_from_hyphenated,
    ndc_from_segments,
    nine_digit,
    segment_to_int,
    strict_nine_digit,
)
from rxcollate.functions.text import (
    as_double,
    clean_field,
    first_word,
    is_decimal_number,
    null_tokens,
    rstrip_ws,
    strip_ws,
    trim_field,
    zfill,
)
from rxcollate.functions.units import (
    amount_to_mg,
    literal_map,
    lookup,
    mg_factor,
    schedule_digit,
    unit_numerator,
)

__all__ = [
    "amount_to_mg",
    "as_double",
    "clean_field",
    "digit_count",
    "first_word",
    "is_decimal_number",
    "literal_map",
    "lookup",
    "mg_factor",
    "ndc_from_hyphenated",
    "ndc_from_segments",
    "nine_digit",
    "null_tokens",
    "rstrip_ws",
    "schedule_digit",
    "segment_to_int",
    "strict_nine_digit",
    "strip_ws",
    "trim_field",
    "unit_numerator",
    "zfill",
]
