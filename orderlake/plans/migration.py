"""Adopting a lake that was stored as `silver/<source>/YYYY/MM/orders.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from orderlake.plans.medallion import LAYER_KEYS, LakePaths, build_gold
from orderlake.settings import FIELD_NAMES, MONTH, SOURCE, YEAR
from orderlake.sinks.writers import partitioned_parquet_write
from orderlake.sources.lake import parquet_lake_scan

#: Silver as `medallion.refresh` stores it, the extra columns included.
STORED_SILVER = StructType([
    StructField("Date", TimestampNTZType()),
    *(StructField(name, StringType()) for name in ("Order_ID", "Status", "Status_Normalized", "Reason_cancelled")),
    StructField("Amount", DoubleType()),
    StructField("Buyer", LongType()),
    *(StructField(name, StringType()) for name in ("SKU", "Tracking", "Province", "Note", SOURCE)),
    StructField(YEAR, IntegerType()),
    StructField(MONTH, IntegerType()),
])


def monthly_tree_scan(spark: SparkSession, tree: str) -> DataFrame:
    """The rows of every `<tree>/<source>/YYYY/MM/orders.parquet` with the columns of today's silver.

    Columns are matched by name and are null where a file lacks them; no file is opened to learn its schema. Source,
    Year and Month are taken from the folders where a row has none, so that every row has a place."""
    header = {field: name for name, field in FIELD_NAMES.items()}
    wide = {YEAR: LongType(), MONTH: LongType()}  # files hold either width
    schema = StructType([StructField(header.get(f.name, f.name), wide.get(f.name, f.dataType)) for f in STORED_SILVER])
    rows = spark.read.schema(schema).parquet(f"{tree.rstrip('/')}/*/*/*/orders.parquet")
    file = F.split(F.expr("_metadata.file_path"), "/orders[.]parquet")[0]
    folder = lambda place: F.element_at(F.split(file, "/"), place)
    keys = {
        SOURCE: F.coalesce(F.nullif(F.col(SOURCE), F.lit("")), F.url_decode(F.replace(folder(-3), F.lit("+"), F.lit("%2B")))),
        YEAR: F.coalesce(YEAR, folder(-2)).cast("int"), MONTH: F.coalesce(MONTH, folder(-1)).cast("int"),
    }
    return rows.select(*(keys.get(f.name, F.col(f"`{header.get(f.name, f.name)}`")).alias(f.name) for f in STORED_SILVER))


def migrate(spark: SparkSession, tree: str, root: str) -> DataFrame:
    """Store the rows of an old silver tree as the silver and gold layers below `root`, and return the
    gold orders. The tree stays as it is; a second run stores the same rows again."""
    paths = LakePaths(root)
    partitioned_parquet_write(monthly_tree_scan(spark, tree), paths.silver, LAYER_KEYS, together=True)
    build_gold(spark, paths, STORED_SILVER)
    return parquet_lake_scan(spark, paths.gold, schema=STORED_SILVER)
