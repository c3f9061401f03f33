"""Parsing of the postcode lookup's delimited text lines.

The lookup file is delimited text rather than CSV: there is no quoting,
``\\N`` alone is NULL, ``\\,`` is a literal comma, ``\\\\`` a literal backslash
and an empty field is the empty string.  Coordinates must be exact decimals
that fit decimal(18,15) without rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsales.schema import COORD

LOOKUP_FIELDS = ["postcode", "name", "x", "y"]

# A field: \N alone, or runs of characters other than backslash and comma and
# the two other escapes.  Anything else makes the line invalid.
_FIELD = r"(?:\\N(?=,|\z)|(?:[^\\,]++|\\[,\\])*+)"
WELL_ESCAPED = r"\A" + _FIELD + "(?:," + _FIELD + r")*+\z"
_SPLIT = ",(" + _FIELD + ")"
# At most 15 decimals, but for zeros after them: the text itself is exact.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]{1,15}0*)?\z"


def _decode(f: Column) -> Column:
    return F.when(f == r"\N", F.lit(None).cast("string")).otherwise(
        F.regexp_replace(f, r"\\(.)", "$1"))


def _exact_decimal(text: Column) -> Column:
    """The decimal value when it fits decimal(18,15) exactly, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(COORD.simpleString()))


def parse_lookup_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed lookup rows plus a ``reason`` column, NULL for valid lines."""
    line = F.col(line_col)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_SPLIT), 1)
    df = (lines.withColumn("_ok", line.rlike(WELL_ESCAPED))
               .withColumn("_f", F.transform(raw, _decode)))
    fld = [F.try_element_at(F.col("_f"), F.lit(i + 1)) for i in range(4)]
    x, y = _exact_decimal(fld[2]), _exact_decimal(fld[3])
    n = F.size(F.col("_f"))
    reason = (F.when(~F.col("_ok"), F.lit("unknown backslash escape"))
              .when(n != 4, F.concat(F.lit("expected 4 fields, found "), n.cast("string")))
              .when(fld[2].isNotNull() & x.isNull(), F.lit("x is not an exact decimal"))
              .when(fld[3].isNotNull() & y.isNull(), F.lit("y is not an exact decimal")))
    return (df.select(*[c for c in lines.columns],
                      fld[0].alias("postcode"), fld[1].alias("name"),
                      x.alias("x"), y.alias("y"), reason.alias("reason")))
