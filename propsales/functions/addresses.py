"""Uniform spellings of addresses, as column expressions.

Each of them gives NULL for NULL and '' for '', and changes nothing when it is
applied to its own result.  Accents stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propsales.functions.columns import col

# White space of any script, not only the ASCII kinds.
_SPACE = r"(?U)\s+"

# Postcodes without their space: one or two letters, a digit, perhaps a letter or
# digit, then the inward code of a digit and two letters.
_JOINED_POSTCODE = r"^([A-Z]{1,2}[0-9][A-Z0-9]?)([0-9][A-Z]{2})\z"

# Street types as they are abbreviated at the end of a street, and in full.
STREET_TYPES = {
    "AV": "AVENUE", "AVE": "AVENUE", "CL": "CLOSE", "CRES": "CRESCENT", "CT": "COURT", "DR": "DRIVE",
    "GDNS": "GARDENS", "GR": "GROVE", "LN": "LANE", "PL": "PLACE", "RD": "ROAD", "ST": "STREET", "TER": "TERRACE",
}


def plain(c: str | Column) -> Column:
    """Upper case, one space between words and none at either end."""
    return F.trim(F.regexp_replace(F.upper(col(c)), _SPACE, " "))


def standard_postcode(c: str | Column = "postcode") -> Column:
    """Postcodes as 'SW8 1AB', whatever their case and spaces; other values plain."""
    joined = F.regexp_replace(F.upper(col(c)), _SPACE, "")
    return F.when(joined.rlike(_JOINED_POSTCODE), F.regexp_replace(joined, _JOINED_POSTCODE, "$1 $2")).otherwise(plain(c))


def standard_street(c: str | Column = "street") -> Column:
    """Plain, without full stops, apostrophes, commas and hyphens, and with the
    street type at the end written out."""
    text = plain(F.translate(col(c), ",-.'’", "  "))
    last = F.regexp_extract(text, " ([A-Z]+)$", 1)
    full = F.lit(None).cast("string")
    for short, name in STREET_TYPES.items():
        full = F.when(last == short, F.lit(name)).otherwise(full)
    return F.when(full.isNull(), text).otherwise(F.concat(F.regexp_replace(text, "[A-Z]+$", ""), full))


CLEANED = {name: plain for name in ("building_1", "building_2", "town", "city", "district", "county")} | {
    "street": standard_street, "postcode": standard_postcode}
