"""Column expressions for dose units and amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxcollate.functions.text import _col, as_double
from rxcollate.rules import MG_FACTORS, SCHEDULE_CODES


def literal_map(mapping: Mapping) -> Column:
    """A literal MapType column from a small Python mapping."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(mapping: Mapping, key: Column | str) -> Column:
    """Value for ``key`` in a small constant mapping; NULL when absent or NULL."""
    key = _col(key)
    return F.when(key.isNotNull(), F.try_element_at(literal_map(mapping), key))


def unit_numerator(c: Column | str) -> Column:
    """Upper-cased text before the first ``/``: ``mg/5mL`` gives ``MG``."""
    return F.upper(F.substring_index(_col(c), "/", 1))


def mg_factor(unit: Column | str, factors: Mapping[str, float] = MG_FACTORS) -> Column:
    """Multiplier from the unit to milligrams; NULL for units that are not weights."""
    return lookup(factors, unit)


def amount_to_mg(
    amount_value: Column | str, unit: Column | str, factors: Mapping[str, float] = MG_FACTORS
) -> Column:
    """Dose in milligrams in double arithmetic; NULL when the unit is not a weight."""
    return mg_factor(unit, factors) * _col(amount_value)


def schedule_digit(c: Column | str, codes: Mapping[str, str] = SCHEDULE_CODES) -> Column:
    """Schedule name ``CI``…``CV`` to its digit, case-sensitively; anything else NULL."""
    return lookup(codes, c)


__all__ = [
    "amount_to_mg",
    "as_double",
    "literal_map",
    "lookup",
    "mg_factor",
    "schedule_digit",
    "unit_numerator",
]
