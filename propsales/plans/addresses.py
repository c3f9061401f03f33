"""Jobs on uniformly spelled addresses: a cleaned copy of the stored sales, the
street spellings that cleaning would unite, and a register of properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.functions.addresses import CLEANED, standard_postcode, standard_street
from propsales.schema import SALES, SALES_COLUMNS
from propsales.session import fresh_dir
from propsales.sources.tables import load


def cleaned(sales: DataFrame) -> DataFrame:
    """The same rows with every address column in its standard spelling."""
    return sales.withColumns({name: spell(name) for name, spell in CLEANED.items() if name in sales.columns})


def cleaning_log(sales: DataFrame) -> DataFrame:
    """What ``cleaned`` changes: column, old value, new value and number of rows.
    Equal changes are added up before anything is shuffled."""
    changes = F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).alias("old_value"),
                                 spell(name).alias("new_value")) for name, spell in CLEANED.items()])
    changed = F.filter(changes, lambda c: c["old_value"] != c["new_value"])
    return (sales.select(F.inline(changed)).groupBy("column", "old_value", "new_value")
                 .agg(F.count(F.lit(1)).alias("n_rows")))


def standardise(sales: DataFrame, path: str) -> None:
    """Write the cleaned table to ``<path>/sales`` and the log of what changed to
    ``<path>/changes``.  The given table stays as it is."""
    cleaned(sales).write.mode("errorifexists").parquet(f"{path}/sales")
    cleaning_log(sales).write.mode("errorifexists").parquet(f"{path}/changes")


def outward_part(postcode: Column) -> Column:
    """What stands before the first space of a cleaned postcode, or NULL."""
    return F.when(postcode.contains(" "), F.substring_index(postcode, " ", 1))


def street_variants(*tables: DataFrame) -> DataFrame:
    """Street spellings of an outward code that have the same standard form as
    another spelling there, with the rows of each.

    Rows are added up by spelling first, so a street of many sales is one row of
    the comparison.
    """
    spellings = None
    for table in tables:
        own = (table.select(outward_part(standard_postcode()).alias("outward_code"), "street")
                    .groupBy("outward_code", "street").agg(F.count(F.lit(1)).alias("n_rows")))
        spellings = own if spellings is None else spellings.unionByName(own)
    spellings = (spellings.groupBy("outward_code", "street").agg(F.sum("n_rows").alias("n_rows"))
                          .withColumn("standard_street", standard_street())
                          .where(F.col("outward_code").isNotNull() & (F.col("standard_street") != "")))
    streets = (spellings.groupBy("outward_code", "standard_street")
                        .agg(F.collect_list(F.struct("street", "n_rows")).alias("_all")).where(F.size("_all") > 1))
    return streets.select("outward_code", F.inline("_all"), "standard_street").select(
        "outward_code", "street", "standard_street", "n_rows")


PROPERTY = ["postcode", "building_1", "building_2", "street"]


def with_home(table: DataFrame, *columns: str) -> DataFrame:
    """Rows with their cleaned postcode, building and street, a missing value being
    an empty one."""
    part = lambda name: F.coalesce(CLEANED[name](name), F.lit("")).alias(name)
    return table.select(*map(part, PROPERTY), *columns)


def property_register(stored: DataFrame, keyed: DataFrame) -> DataFrame:
    """One row per property with its distinct sales in the order of their dates,
    from stored sales and those typed in by hand.

    A property is a cleaned postcode, building and street; a missing building part
    or street counts as an empty one.  Rows without a postcode, date or price are
    left out.  ``n_keyed_only`` counts the sales that only ``keyed`` has.  Copies of
    a sale are collapsed before they are shuffled.
    """
    sale = ["transaction_date", "price"]
    every = (with_home(stored, *sale).withColumn("_held", F.lit(1))
             .unionByName(with_home(keyed, *sale).withColumn("_held", F.lit(0)))
             .where((F.col("postcode") != "") & F.col("transaction_date").isNotNull() & F.col("price").isNotNull())
             .groupBy(*PROPERTY, *sale).agg(F.max("_held").alias("_held")))
    return every.groupBy(*PROPERTY).agg(F.sort_array(F.collect_list(F.struct(*sale))).alias("sales"),
                                        F.count_if(F.col("_held") == 0).alias("n_keyed_only"))


def keyed_sales_check(keyed: DataFrame, stored: DataFrame) -> DataFrame:
    """What the stored sales say about every sale typed in by hand, and the least
    entry of the same sale.

    ``status`` is ``incomplete`` without a postcode, date or price; ``unknown_home``
    if nothing is stored of the home; ``stored`` if the sale is; ``price_differs`` if
    the home was sold on that day at another price or none; else ``new``.
    """
    day, sale = [*PROPERTY, "transaction_date"], [*PROPERTY, "transaction_date", "price"]
    entries = with_home(keyed, "transaction_date", "price", "entry_no")
    complete = (F.col("postcode") != "") & F.col("transaction_date").isNotNull() & F.col("price").isNotNull()
    held = with_home(stored, "transaction_date", "price").distinct()
    out = entries.join(entries.where(complete).groupBy(*sale).agg(F.min("entry_no").alias("same_as")), sale, "left")
    for name, keys in (("_home", PROPERTY), ("_day", day), ("_sale", sale)):
        out = out.join(held.select(*keys).distinct().withColumn(name, F.lit(True)), keys, "left")
    status = (F.when(~complete, "incomplete").when(F.col("_home").isNull(), "unknown_home")
               .when(F.col("_sale"), "stored").when(F.col("_day"), "price_differs").otherwise("new"))
    return out.select("entry_no", status.alias("status"), "same_as")


def check_keyed_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_sales_check(load(spark, tables_dir, "keyed_sales"), load(spark, tables_dir, "sold_homes"))


def standardise_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "standard-addresses")
    standardise(load(spark, tables_dir, "sold_homes"), path)
    return spark.read.schema(SALES).parquet(f"{path}/sales").select(*SALES_COLUMNS)


def address_variants_by_street_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return street_variants(load(spark, tables_dir, "sold_homes"), load(spark, tables_dir, "keyed_sales"))


def property_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return property_register(load(spark, tables_dir, "sold_homes"), load(spark, tables_dir, "keyed_sales"))


# Check SQL (DuckDB dialect, over the tables as views of the same names).

_SPACE = r"[\s\x0b\x85\p{Z}]+"


def _plain_sql(text: str) -> str:
    return f"trim(regexp_replace(upper({text}), '{_SPACE}', ' ', 'g'))"


_JOINED = f"regexp_replace(upper(postcode), '{_SPACE}', '', 'g')"
_POSTCODE = f"""CASE WHEN regexp_full_match({_JOINED}, '[A-Z]{{1,2}}[0-9][A-Z0-9]?[0-9][A-Z]{{2}}')
  THEN left({_JOINED}, -3) || ' ' || right({_JOINED}, 3) ELSE {_plain_sql('postcode')} END"""
_BARE_STREET = _plain_sql("regexp_replace(regexp_replace(street, '[.''’]', '', 'g'), '[,-]', ' ', 'g')")
_TYPES = "MAP {'AV': 'AVENUE', 'AVE': 'AVENUE', 'CL': 'CLOSE', 'CRES': 'CRESCENT', 'CT': 'COURT', 'DR': 'DRIVE', " \
         "'GDNS': 'GARDENS', 'GR': 'GROVE', 'LN': 'LANE', 'PL': 'PLACE', 'RD': 'ROAD', 'ST': 'STREET', 'TER': 'TERRACE'}"
_STREET = f"""array_to_string(list_transform(string_split({_BARE_STREET}, ' '),
  lambda w, i: CASE WHEN i > 1 AND i = len(string_split({_BARE_STREET}, ' ')) THEN coalesce({_TYPES}[w], w) ELSE w END), ' ')"""

STANDARDISE_ADDRESSES_SQL = f"""
SELECT id, created, price, transaction_date, {_POSTCODE} AS postcode, type, new_build, estate_type,
       {_plain_sql('building_1')} AS building_1, {_plain_sql('building_2')} AS building_2, {_STREET} AS street,
       {_plain_sql('town')} AS town, {_plain_sql('city')} AS city, {_plain_sql('district')} AS district,
       {_plain_sql('county')} AS county, extra1, extra2
FROM sold_homes
"""

ADDRESS_VARIANTS_BY_STREET_SQL = f"""
WITH spelled AS (
  SELECT CASE WHEN contains(p, ' ') THEN split_part(p, ' ', 1) END AS outward_code, street, standard_street
  FROM (SELECT {_POSTCODE} AS p, street, {_STREET} AS standard_street
        FROM (SELECT postcode, street FROM sold_homes UNION ALL SELECT postcode, street FROM keyed_sales))),
counted AS (SELECT outward_code, street, standard_street, count(*) AS n_rows FROM spelled
            WHERE outward_code IS NOT NULL AND standard_street <> '' GROUP BY ALL)
SELECT * FROM counted QUALIFY count(*) OVER (PARTITION BY outward_code, standard_street) > 1
"""

PROPERTY_REGISTER_SQL = f"""
WITH cleaned AS (
  SELECT {_POSTCODE} AS postcode, coalesce({_plain_sql('building_1')}, '') AS building_1,
         coalesce({_plain_sql('building_2')}, '') AS building_2, coalesce({_STREET}, '') AS street,
         transaction_date, price, stored
  FROM (SELECT postcode, building_1, building_2, street, transaction_date, price, 1 AS stored FROM sold_homes
        UNION ALL SELECT postcode, building_1, building_2, street, transaction_date, price, 0 FROM keyed_sales)
  WHERE transaction_date IS NOT NULL AND price IS NOT NULL),
one AS (SELECT postcode, building_1, building_2, street, transaction_date, price, max(stored) AS stored
        FROM cleaned WHERE postcode <> '' GROUP BY ALL)
SELECT postcode, building_1, building_2, street,
       list((transaction_date, price) ORDER BY transaction_date, price) AS sales,
       count(*) FILTER (WHERE stored = 0) AS n_keyed_only
FROM one GROUP BY ALL
"""

_HOME = f"""{_POSTCODE} AS p, coalesce({_plain_sql('building_1')}, '') AS b1, coalesce({_plain_sql('building_2')}, '') AS b2,
  coalesce({_STREET}, '') AS s, transaction_date AS d, price"""

CHECK_KEYED_SALES_SQL = f"""
WITH k AS (SELECT entry_no, {_HOME} FROM keyed_sales), h AS (SELECT DISTINCT {_HOME} FROM sold_homes)
SELECT entry_no,
  CASE WHEN coalesce(p, '') = '' OR d IS NULL OR price IS NULL THEN 'incomplete'
       WHEN NOT EXISTS (SELECT 1 FROM h WHERE (h.p, h.b1, h.b2, h.s) = (k.p, k.b1, k.b2, k.s)) THEN 'unknown_home'
       WHEN EXISTS (SELECT 1 FROM h WHERE (h.p, h.b1, h.b2, h.s, h.d, h.price) = (k.p, k.b1, k.b2, k.s, k.d, k.price)) THEN 'stored'
       WHEN EXISTS (SELECT 1 FROM h WHERE (h.p, h.b1, h.b2, h.s, h.d) = (k.p, k.b1, k.b2, k.s, k.d)) THEN 'price_differs'
       ELSE 'new' END AS status,
  CASE WHEN p <> '' AND d IS NOT NULL AND price IS NOT NULL THEN min(entry_no) OVER (PARTITION BY p, b1, b2, s, d, price) END AS same_as
FROM k
"""
