"""Rule tables and fixed vocabularies, held as plain data.

Every job takes these as parameters with the defaults below, so a caller can
swap a threshold list, a unit table or a null-token set without touching the
job code. They are small constants; jobs compile them into literal map
expressions (JVM-side, no join, no shuffle).
"""

from __future__ import annotations

# Field values read as missing at every file boundary (CSV / fixed-width
# readers of the directory tooling treat these as null). The empty string is
# included.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Opioid dose thresholds in mg, keyed by the first word of the ingredient
# name: a dose at or above the threshold codes the ingredient as 1, below as -1.
OPIOID_THRESHOLDS_MG = {
    "CODEINE": 30.0,
    "FENTANYL": 0.0125,
    "HYDROCODONE": 5.0,
    "HYDROMORPHONE": 2.0,
    "MEPERIDINE": 0.0,
    "MORPHINE": 10.0,
    "OXYCODONE": 5.0,
    "OXYMORPHONE": 5.0,
    "TAPENTADOL": 50.0,
    "TRAMADOL": 50.0,
}

# Opioid-use-disorder recovery ingredients (first word), coded at any dose.
RECOVERY_INGREDIENTS = ("BUPRENORPHINE", "METHADONE", "NALOXONE", "NALTREXONE")

# Multipliers from a weight unit to milligrams; exact, case-sensitive keys.
MG_FACTORS = {
    "UG": 0.001,
    "MCG": 0.001,
    "MG": 1.0,
    "G": 1000.0,
    "GM": 1000.0,
    "KG": 1000000.0,
}

# DEA schedule names as published in product files, to schedule digits.
SCHEDULE_CODES = {"CI": "1", "CII": "2", "CIII": "3", "CIV": "4", "CV": "5"}

# Child-psychiatric categories in indicator-column order.
PSYCHIATRIC_CATEGORIES = (
    "ADHD", "ANTIDEPRESSANT", "ANTIPSYCHOTIC", "MOODSTABILIZER", "ANTIANXIETY", "SLEEP",
)

# Capture-year bounds of the three publication formats (inclusive).
ERA_BOUNDS = (("old", 2000, 2005), ("mid", 2006, 2010), ("new", 2011, 2018))

# Fixed-width layouts: (field name, width) pairs from column 1.
FIXED_WIDTH_LAYOUTS = {
    "old_listings": (
        ("lookup", 10), ("lblcode", 6), ("prodcode", 4), ("strength", 10), ("produnit", 10),
        ("rx_otc", 1), ("dosage", 25), ("firm_no", 7), ("tradename", 100),
    ),
    "old_drugclas": (("lookup", 10), ("prod_class_no", 4), ("drug_class", 52)),
    "old_formulat": (("lookup", 10), ("ai_strength", 10), ("ai_unit", 5), ("active_ingred", 100)),
    "mid_listings": (
        ("lookup", 8), ("lblcode", 7), ("prodcode", 5), ("strength", 10), ("produnit", 11),
        ("rx_otc", 2), ("tradename", 100),
    ),
    "mid_listings_wide": (
        ("lookup", 8), ("lblcode", 7), ("prodcode", 5), ("strength", 10), ("produnit", 11),
        ("rx_otc", 2), ("x", 8), ("tradename", 100),
    ),
    "mid_formulat": (("lookup", 8), ("ai_strength", 10), ("ai_unit", 6), ("active_ingred", 100)),
    "mid_schedule": (("lookup", 8), ("schedule", 1)),
}

# Listings captures published with the wide layout (an extra 8-character
# field before the trade name).
WIDE_LISTING_CAPTURES = ("20070904060000",)

# How each (era, kind) is read: a layout name, or None to skip the file.
# Kinds not listed for an era are an error.
ERA_KIND_LAYOUTS = {
    "old": {"listings": "old_listings", "formulat": "old_formulat", "drugclas": "old_drugclas"},
    "mid": {"listings": "mid_listings", "formulat": "mid_formulat", "schedule": "mid_schedule"},
    "new": {"product": "product", "listings": None, "formulat": None, "drugclas": None,
            "schedule": None},
}

# Product-file column positions (0-based) chosen by the field count of the
# first line: ndc, proprietary_name, name, ingredient, amount, unit, schedule.
PRODUCT_POSITIONS = {
    "16": (0, 2, 4, 12, 13, 14, None),
    "17": (0, 2, 4, 12, 13, 14, 16),
    "other": (1, 3, 5, 13, 14, 15, 17),
}

# First fields that mark line 1 of a product file as a header.
PRODUCT_HEADER_FIELDS = ("PRODUCTNDC", "PRODUCTID")

# Snapshot kinds found in fetched archives.
ARCHIVE_KINDS = ("listings", "formulat", "drugclas", "schedule", "product")

# Where captures are replayed from and where fetched archives land.
DEFAULT_ORIGIN_PREFIX = "https://registry.example.org/ndc/"
DEFAULT_REPLAY_PREFIX = "https://archive.example.org/web/"
DEFAULT_LANDING_PREFIX = "zips/"
