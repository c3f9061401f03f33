"""Column expressions used across reports and jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from propsales.schema import PAYLOAD

EARTH_RADIUS_KM = 6371.0088

# Lower edges of the fixed price bands, in pounds.
PRICE_BAND_FLOORS = [0, 100000, 250000, 500000, 1000000]

# A full postcode: one or two capitals, a digit, an optional capital or digit,
# one space, a digit and two capitals.  The outward part alone is the same
# pattern up to the space.
STANDARD_POSTCODE = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}\z"
OUTWARD_ONLY_POSTCODE = r"^[A-Z]{1,2}[0-9][A-Z0-9]?\z"

# The run of capitals and digits that ends right before the first space.  The
# lazy prefix of non-spaces makes the run the longest one, and it can never
# reach past the first space.
_OUTWARD = r"^[^ ]*?([A-Z0-9]*) "


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_year(c: str | Column = "transaction_date") -> Column:
    """Calendar year of a date."""
    return F.year(col(c))


def sale_month(c: str | Column = "transaction_date") -> Column:
    """Month number 1 to 12 of a date."""
    return F.month(col(c))


def month_start(c: str | Column = "transaction_date") -> Column:
    """First day of the calendar month, as a date (no time zone involved)."""
    return F.trunc(F.to_date(col(c)), "month")


def year_start(c: str | Column = "transaction_date") -> Column:
    """1 January of the year, as a date."""
    return F.trunc(F.to_date(col(c)), "year")


def month_index(c: str | Column = "transaction_date") -> Column:
    """Months since year 0, so that calendar months can be ranged over."""
    return F.year(col(c)) * 12 + F.month(col(c)) - 1


def like_pattern(c: str | Column = "postcode") -> Column:
    """A LIKE prefix pattern: the value followed by '%'; NULL stays NULL."""
    return F.concat(col(c), F.lit("%"))


def outward_code(c: str | Column = "postcode") -> Column:
    """Outward code of a postcode.

    The longest run of A-Z and 0-9 that ends just before the first space,
    possibly empty; NULL when the value is NULL or has no space.  Case
    matters: 'sw8 1ab' gives '8' and ' SW8 1AB' gives ''.
    """
    c = col(c)
    return F.when(c.contains(" "), F.regexp_extract(c, _OUTWARD, 1))


def exact(v) -> Decimal:
    """An exact decimal from an int, str, float or Decimal parameter."""
    return v if isinstance(v, Decimal) else Decimal(str(v))


def box_bounds(centre, half_width) -> tuple[Decimal, Decimal]:
    """Open interval (centre - half_width, centre + half_width), exactly."""
    c, h = exact(centre), exact(half_width)
    return c - h, c + h


def strictly_between(c: str | Column, lo: Decimal, hi: Decimal) -> Column:
    """lo < c < hi, compared as decimals so the bounds stay exact and the
    comparison can be pushed to the Parquet scan."""
    c = col(c)
    return (c > F.lit(lo)) & (c < F.lit(hi))


def in_box(x, y, half_width, x_col: str = "x", y_col: str = "y") -> Column:
    """Points strictly inside the square of the given half width (degrees)."""
    x_lo, x_hi = box_bounds(x, half_width)
    y_lo, y_hi = box_bounds(y, half_width)
    return strictly_between(x_col, x_lo, x_hi) & strictly_between(y_col, y_lo, y_hi)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def strip_cr(c: str | Column = "line") -> Column:
    """Delete every carriage return, including those inside fields."""
    return F.translate(col(c), "\r", "")


def strip_midnight(c: str | Column) -> Column:
    """Drop the ' 00:00' time suffix the feed puts after its dates."""
    return F.regexp_replace(col(c), " 00:00$", "")


def band_floor(c: str | Column = "price") -> Column:
    """Largest fixed band floor not above the price; NULL for NULL or
    negative prices."""
    c = col(c)
    expr = None
    for floor in sorted(PRICE_BAND_FLOORS, reverse=True):
        cond = c >= F.lit(floor)
        expr = F.when(cond, F.lit(floor)) if expr is None else expr.when(cond, F.lit(floor))
    return expr


def postcode_format(c: str | Column = "postcode") -> Column:
    """Shape of a postcode: null, empty, standard, outward_only or other."""
    c = col(c)
    return (F.when(c.isNull(), "null")
            .when(c == "", "empty")
            .when(c.rlike(STANDARD_POSTCODE), "standard")
            .when(c.rlike(OUTWARD_ONLY_POSTCODE), "outward_only")
            .otherwise("other"))


def payload_columns() -> list[Column]:
    """The 16 payload columns in feed order."""
    return [F.col(c) for c in PAYLOAD]
