"""Parsing of raw feed lines into typed payload columns.

A feed line is 16 comma-separated fields.  A quoted field may hold commas and
doubled quotes; a bare empty field is NULL while a quoted empty field is the
empty string.  Carriage returns anywhere in the line are not data.

Everything here is a JVM-side expression: one regular expression validates
the line's quoting, another splits it into fields, and typed values come from
``try_`` casts so that a bad value yields NULL plus a reason instead of an
exception.  Nothing depends on the session's ANSI or time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsales.functions.columns import strip_cr
from propsales.schema import CODE_COLUMNS, PAYLOAD

N_FIELDS = len(PAYLOAD)

# One field: a quoted run with doubled inner quotes, or unquoted text without
# quotes or commas.  Possessive quantifiers keep the match linear and free of
# deep backtracking on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Every field is preceded by one comma once a comma is put before the line,
# so each match is non-empty and fields line up one to one.
_SPLIT = ",(" + _FIELD + ")"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
FEED_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( 00:00)?$"


def split_fields(clean: Column) -> Column:
    """Raw (still quoted) fields of a line whose quoting is well formed."""
    return F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(_SPLIT), 1)


def decodefield(f: Column) -> Column:
    """Bare empty field -> NULL; quoted field -> its content with doubled
    quotes made single; other unquoted text as it is."""
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return (F.when(f == "", F.lit(None).cast("string"))
            .when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(f))


def parse_date(text: Column) -> Column:
    """yyyy-mm-dd with an optional ' 00:00' suffix to a date; NULL if the
    text is not a real calendar date in that form."""
    return F.try_to_date(F.regexp_extract(text, FEED_DATE, 1), "yyyy-MM-dd")


def parse_int(text: Column) -> Column:
    """Optionally signed decimal integer within 32 bits; NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def with_fields(df: DataFrame, line_col: str = "line", drop_cr: bool = True) -> DataFrame:
    """Add ``_clean`` (carriage returns removed unless ``drop_cr`` is False),
    ``_text`` (the decoded fields), ``_well_quoted`` and ``_n`` (the number of
    fields).

    All fields are decoded by one expression.  Sixteen copies of it would make a
    method that is too long for the JVM to compile, and parsing several times slower.
    """
    clean = strip_cr(line_col) if drop_cr else F.col(line_col)
    staged = df.withColumn("_clean", clean).withColumn("_raw", split_fields(F.col("_clean")))
    # The split fields joined back with commas give the line exactly when its
    # quoting is well formed; otherwise the matcher skipped characters.
    return staged.select(*df.columns, "_clean", F.transform("_raw", decodefield).alias("_text"),
                         (F.array_join("_raw", ",") == F.col("_clean")).alias("_well_quoted"),
                         F.size("_raw").alias("_n"))


def field(i: int) -> Column:
    """The decoded text of field ``i`` (0-based); NULL when missing."""
    return F.try_element_at(F.col("_text"), F.lit(i + 1))


def typed_payload() -> list[Column]:
    """Typed payload columns from ``_text``."""
    out = []
    for i, name in enumerate(PAYLOAD):
        raw = field(i)
        if name == "price":
            out.append(parse_int(raw).alias(name))
        elif name == "transaction_date":
            out.append(parse_date(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def rejection_reason() -> Column:
    """Why a line breaks the feed format, or NULL when it is valid, from the columns
    of ``with_fields`` and ``typed_payload``.

    Checks run in order and the first failure is reported, so a line with
    several faults is reported once.
    """
    clean = F.col("_clean")
    n_quotes = F.length(clean) - F.length(F.replace(clean, F.lit('"'), F.lit("")))
    n = F.col("_n")
    price = field(PAYLOAD.index("price"))
    date = field(PAYLOAD.index("transaction_date"))
    reason = (F.when(clean == "", F.lit("blank line"))
              .when(~F.col("_well_quoted") & (n_quotes % 2 == 1), F.lit("unclosed quote"))
              .when(~F.col("_well_quoted"), F.lit("malformed quoting"))
              .when(n != N_FIELDS,
                    F.concat(F.lit(f"expected {N_FIELDS} fields, found "), n.cast("string")))
              .when(price.isNotNull() & F.col("price").isNull(),
                    F.lit("price is not a 32-bit integer"))
              .when(date.isNotNull() & F.col("transaction_date").isNull(),
                    F.lit("transaction_date is not a yyyy-mm-dd calendar date")))
    for name in CODE_COLUMNS:
        reason = reason.when(F.length(name) > 1, F.lit(f"{name} is longer than one character"))
    return reason
