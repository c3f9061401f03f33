"""Spatial helpers over the postcode lookup's points.

Neighbouring points within a square are found with a grid join: every point
is keyed by its grid cell (cells as wide as the half width) and joined with
the points of the 3 x 3 cells around it, then the exact strict box test is
applied.  Only candidate pairs from adjacent cells are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propsales.functions.columns import exact, haversine_km
from propsales.operators.relational import sized_broadcast


def _cells(points: DataFrame, half_width) -> DataFrame:
    h = F.lit(exact(half_width))
    return points.select("postcode", "x", "y",
                         F.floor(F.col("x") / h).cast("long").alias("_cx"),
                         F.floor(F.col("y") / h).cast("long").alias("_cy"))


def neighbour_codes(areas: DataFrame, half_width) -> DataFrame:
    """Distinct (postcode, neighbour) pairs of lookup codes having points
    that differ by less than ``half_width`` in both x and y (exact decimal
    comparison); every located code is its own neighbour."""
    pts = (areas.where(F.col("postcode").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
                .select("postcode", "x", "y").distinct())
    cells = _cells(pts, half_width)
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    around = (cells.select(F.col("postcode").alias("neighbour"), F.col("x").alias("nx"),
                           F.col("y").alias("ny"), F.inline(shifts), "_cx", "_cy")
                   .select("neighbour", "nx", "ny", (F.col("_cx") + F.col("dx")).alias("_cx"),
                           (F.col("_cy") + F.col("dy")).alias("_cy")))
    h = F.lit(exact(half_width))
    pairs = cells.join(sized_broadcast(around), ["_cx", "_cy"]).where(
        (F.abs(F.col("x") - F.col("nx")) < h) & (F.abs(F.col("y") - F.col("ny")) < h))
    return pairs.select("postcode", "neighbour").distinct()


def codes_within_km(areas: DataFrame, lat, lon, radius_km: float) -> DataFrame:
    """Distinct lookup codes with at least one point within ``radius_km``
    great-circle distance of (lat, lon)."""
    located = areas.where(F.col("postcode").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    d = haversine_km(F.col("x").cast("double"), F.col("y").cast("double"),
                     F.lit(float(lat)), F.lit(float(lon)))
    return located.where(d <= F.lit(float(radius_km))).select("postcode").distinct()
