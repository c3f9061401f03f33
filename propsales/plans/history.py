"""The sales history: every payload the table ever held, with the snapshots it
was valid for, so that the table of any past night can be queried.

The history follows the published versions of the sales table.  Each step compares
the payloads that are valid now with those of the next version, in one grouping,
and writes what it found as a new part: payloads that ended, which no later step
touches again, and those still valid, which the next step replaces.  Repeated rows
are one payload, NULL equals NULL, and load stamps are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propsales.plans.streams import follow_into
from propsales.schema import PAYLOAD, PAYLOAD_SCHEMA
from propsales.session import fresh_dir
from propsales.sinks import store
from propsales.sinks.folders import new_folder

HISTORY = T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField("from_snapshot", T.LongType()),
                        T.StructField("to_snapshot", T.LongType())])
ENDED = "ended"  # partition column of a part


def step(valid: DataFrame, sales: DataFrame, snapshot: int, previous: int | None) -> DataFrame:
    """History rows after one more snapshot: payloads still in ``sales`` keep
    their start and have no end, new ones start now, and the others of ``valid``
    end with the ``previous`` snapshot."""
    before = valid.select(*PAYLOAD, "from_snapshot", F.lit(0).alias("_now"))
    now = sales.select(*PAYLOAD, F.lit(None).cast("bigint").alias("from_snapshot"), F.lit(1).alias("_now"))
    rows = before.unionByName(now).groupBy(*PAYLOAD).agg(F.min("from_snapshot").alias("_from"), F.max("_now").alias("_now"))
    held = F.col("_now") == 1
    return rows.select(*PAYLOAD, F.coalesce("_from", F.lit(snapshot)).cast("bigint").alias("from_snapshot"),
                       F.when(~held, F.lit(previous)).cast("bigint").alias("to_snapshot"), (~held).alias(ENDED))


def catch_up(spark: SparkSession, root: str, sales: str = "sales", table: str = "sales_history") -> list[int]:
    """Bring the history in line with the published versions of ``sales``, in the
    order of their snapshots; returns the snapshots added.

    Of several versions of one snapshot the newest counts, and versions that no
    snapshot produced are left out.  A run that was cut short is simply repeated.
    """
    done = store.applied_snapshot(spark, root, table)
    versions = {}
    for row in store.version_history(spark, root, sales).where("snapshot IS NOT NULL").orderBy("version").collect():
        versions[row["snapshot"]] = row["version"]
    todo = sorted(s for s in versions if done is None or s > done)
    for snapshot in todo:
        valid = (spark.createDataFrame([], HISTORY) if done is None
                 else _read(spark, root, table, [store.current(spark, root, table)["path"]]).where(~F.col(ENDED)))
        path = new_folder(_parts(root, table), "part=")
        rows = step(valid, store.read_sales_version(spark, root, versions[snapshot], sales), snapshot, done)
        rows.write.mode("errorifexists").partitionBy(ENDED).parquet(path)
        store.publish(spark, root, table, path, f"snapshot {snapshot}", snapshot)
        done = snapshot
    return todo


def _parts(root: str, table: str) -> str:
    return f"{root}/{table}/parts"


def _read(spark: SparkSession, root: str, table: str, paths: list[str]) -> DataFrame:
    schema = T.StructType([*HISTORY.fields, T.StructField(ENDED, T.BooleanType())])
    return spark.read.schema(schema).option("basePath", _parts(root, table)).parquet(*paths).drop("part")


def read_history(spark: SparkSession, root: str, table: str = "sales_history") -> DataFrame:
    """All payloads with ``from_snapshot`` and ``to_snapshot``, the first and last
    snapshot of each unbroken time that they were held; the last is NULL while a
    payload is valid."""
    paths = store.published_paths(spark, root, table)
    if not paths:
        return spark.createDataFrame([], HISTORY)
    ended = _read(spark, root, table, paths).where(F.col(ENDED))
    valid = _read(spark, root, table, paths[-1:]).where(~F.col(ENDED))
    return ended.unionByName(valid).drop(ENDED)


def as_of(history: DataFrame, snapshot: int) -> DataFrame:
    """The distinct payloads that the table held after a snapshot."""
    return history.where((F.col("from_snapshot") <= snapshot)
                         & (F.col("to_snapshot").isNull() | (F.col("to_snapshot") >= snapshot))).select(*PAYLOAD)


def sales_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the landed snapshots and keep the history of the table."""
    root = fresh_dir(spark, "history")
    follow_into(spark, tables_dir, root)
    catch_up(spark, root)
    return read_history(spark, root)
