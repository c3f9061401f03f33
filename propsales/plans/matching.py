"""Address matching: stored sales whose addresses are spelled differently
but denote the same property.

Each address part is normalised (upper case, punctuation removed, runs of
white space collapsed, common street-type abbreviations expanded; postcode
without any spaces), a street with one letter mistyped counts as the usual one
of its building, and spellings sharing the normalised key are one property.  The report lists every raw spelling of a property that has more
than one, with row counts, so no pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsales.sources.tables import load

ADDRESS = ["postcode", "building_1", "building_2", "street"]
TYPED = 8  # letters of a street name in which one may be mistyped

# Street-type abbreviations and the words they stand for.
ABBREVIATIONS = {
    "RD": "ROAD", "ST": "STREET", "AVE": "AVENUE", "AV": "AVENUE", "LN": "LANE",
    "DR": "DRIVE", "CL": "CLOSE", "CT": "COURT", "CRES": "CRESCENT", "GDNS": "GARDENS",
    "GRN": "GREEN", "GR": "GROVE", "PL": "PLACE", "SQ": "SQUARE", "TER": "TERRACE",
    "TERR": "TERRACE", "PDE": "PARADE", "WY": "WAY", "MS": "MEWS", "RI": "RISE",
}


def normalised_text(c: Column) -> Column:
    """Upper case, punctuation to spaces, single spaces, trimmed, with
    abbreviations expanded word by word."""
    t = F.upper(c)
    t = F.regexp_replace(t, r"[^\p{L}\p{N}]+", " ")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    words = F.split(t, " ")
    table = F.create_map(*[x for k, v in ABBREVIATIONS.items() for x in (F.lit(k), F.lit(v))])
    expanded = F.transform(words, lambda w: F.coalesce(table[w], w))
    return F.when(c.isNull(), None).otherwise(F.array_join(expanded, " "))


def normalised_postcode(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"\s+", ""))


def address_key(df: DataFrame) -> Column:
    """Postcode and building, without the street."""
    parts = [normalised_postcode(F.col("postcode"))] + [normalised_text(F.col(c)) for c in ADDRESS[1:3]]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def usual_streets(streets: DataFrame) -> DataFrame:
    """For each street of a postcode and building, the most frequent one that
    it is a typing error away from, itself included.

    One letter may differ, in names of at least ``TYPED`` letters.  Only streets
    given for the same building and postcode are compared, which are few.
    """
    other = streets.select("_place", F.col("_street").alias("_other"), F.col("_n").alias("_other_n"))
    near = (F.length("_street") >= TYPED) & (F.levenshtein("_street", "_other", 1) >= 0)
    return (streets.join(other, "_place").where((F.col("_street") == F.col("_other")) | near)
                   .groupBy("_place", "_street")
                   .agg(F.max(F.struct("_other_n", "_other"))["_other"].alias("_usual")))


def address_variants(sales: DataFrame) -> DataFrame:
    """Raw spellings that share a normalised address with another spelling.  A
    missing part and an empty one are the same."""
    spellings = (sales.where(F.col("postcode").isNotNull() & (F.trim("postcode") != ""))
                      .groupBy(*ADDRESS).agg(F.count(F.lit(1)).alias("n_rows")))
    street = F.coalesce(normalised_text(F.col("street")), F.lit(""))
    keyed = spellings.withColumns({"_place": address_key(spellings), "_street": street})
    usual = usual_streets(keyed.groupBy("_place", "_street").agg(F.sum("n_rows").alias("_n")))
    keyed = (keyed.join(usual, ["_place", "_street"])
                  .withColumn("match_key", F.concat_ws("|", "_place", "_usual")))
    w = Window.partitionBy("match_key")
    return (keyed.withColumn("n_spellings", F.count(F.lit(1)).over(w))
                 .where(F.col("n_spellings") >= 2)
                 .select("match_key", *ADDRESS, "n_rows", "n_spellings"))


def fuzzy_address_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_variants(load(spark, tables_dir, "sold_homes"))
