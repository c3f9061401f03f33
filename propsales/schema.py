"""Schemas of the stored tables, the feed payload and snapshot notices."""

from pyspark.sql import types as T

# Feed field order, which is also the order of the stored payload columns.
PAYLOAD = [
    "id", "price", "transaction_date", "postcode", "type", "new_build",
    "estate_type", "building_1", "building_2", "street", "town", "city",
    "district", "county", "extra1", "extra2",
]

# Payload columns that hold a one-character code.
CODE_COLUMNS = ["type", "new_build", "estate_type", "extra1", "extra2"]

# Column names a headered change file carries (bound by position, not name).
CHANGE_FILE_HEADER = [
    "ID", "PRICE", "DATE", "POSTCODE", "TYPE", "NEW_BUILD", "ESTATE_TYPE",
    "BUILDING_NO", "BUILDING_NAME", "STREET", "TOWN", "CITY", "DISTRICT",
    "COUNTY", "EXTRA1", "EXTRA2",
]


def _type_of(name: str) -> T.DataType:
    if name == "price":
        return T.IntegerType()
    if name == "transaction_date":
        return T.DateType()
    return T.StringType()


PAYLOAD_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in PAYLOAD])

# The stored sales table: payload plus the load stamp, in table order.
SALES_COLUMNS = ["id", "created"] + PAYLOAD[1:]
SALES = T.StructType(
    [T.StructField("id", T.StringType(), True),
     T.StructField("created", T.TimestampNTZType(), True)]
    + [T.StructField(c, _type_of(c), True) for c in PAYLOAD[1:]]
)

# Stored layout adds the partition column derived from transaction_date.
PARTITION_COLUMN = "sale_year"

COORD = T.DecimalType(18, 15)
AREAS = T.StructType([
    T.StructField("postcode", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("x", COORD, True),
    T.StructField("y", COORD, True),
])

MANIFEST = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
])

FEED_LINES = T.StructType([
    T.StructField("snapshot", T.LongType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

LOOKUP_LINES = T.StructType([
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Sales typed in by hand from paper records.
KEYED_SALES = T.StructType(
    [T.StructField("entry_no", T.LongType(), True)]
    + [T.StructField(c, _type_of(c), True) for c in ("price", "transaction_date", "postcode", "building_1",
                                                     "building_2", "street", "city")]
)
