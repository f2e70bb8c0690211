"""Incremental ingest of workbook versions with Structured Streaming.

Workbook versions arrive as a stream (a folder of listing files, a message bus...). Each
micro-batch is handled in `foreachBatch` and leaves three append-only tables below a
root, each partitioned by the micro-batch id:

- `arrivals/`: every version that arrived, with its error class when unreadable;
- `rows/`: the silver rows of the versions that were the newest of their path when they
  arrived (older arrivals are ignored);
- `contrib/`: those versions' per source-month order counts.

The current state is a view over them: the latest version of each path (max modified_at,
tie larger file_id, taken over all arrivals) selects which rows and counts are live. A
new version therefore replaces all rows of its path at the moment its arrival is
committed, and an unreadable newer version removes them. A batch rerun after a stop
rewrites its own partitions with the same content, and the streaming checkpoint
records which batches committed, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import layers
from orderlake.operators.layers import SILVER_COLUMNS
from orderlake.operators.metrics import five_counts, status_rates
from orderlake.settings import (
    ERR_INVALID,
    ERR_PASSWORD,
    MONTH,
    OLE_MAGIC,
    SOURCE,
    STATUS_NORMALIZED,
    YEAR,
)
from orderlake.sources.raw import RawLake
from orderlake.sources.workbooks import current_versions, describe
from orderlake.storage import is_folder, path_exists, run_folder

WORKBOOK_SCHEMA = (
    "file_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz, "
    "magic string, sheet_names array<string>, header array<string>"
)
VERSION_FIELDS = [c.split()[0] for c in WORKBOOK_SCHEMA.split(", ")]
COUNT_COLUMNS = ("total_orders", "delivered", "cancelled", "returned", "failed")
ARRIVALS_SCHEMA = WORKBOOK_SCHEMA + ", error string, batch_id int"
ROWS_TABLE_SCHEMA = (
    "path string, file_id bigint, Date timestamp_ntz, Source string, Order_ID string, "
    "Status string, Status_Normalized string, Reason_cancelled string, Year int, Month int, "
    "batch_id int"
)
CONTRIB_SCHEMA = (
    "path string, file_id bigint, Source string, Year int, Month int, "
    + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    + ", batch_id int"
)


class WorkbookIngest:
    """`foreachBatch` handler that upserts silver rows per workbook path."""

    def __init__(self, lake: RawLake, root: str):
        self.lake = lake
        self.root = root.rstrip("/")

    @property
    def arrivals_path(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def contrib_path(self) -> str:
        return f"{self.root}/contrib"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/metrics"

    @staticmethod
    def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
        """A stored table with its declared schema; empty before its first write."""
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def _earlier_arrivals(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if not path_exists(spark, self.arrivals_path):
            return None
        return self._read(spark, self.arrivals_path, ARRIVALS_SCHEMA).where(F.col("batch_id") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = batch.select(*VERSION_FIELDS)
        arrived = describe(self.lake, versions)
        error = F.when(
            (F.col("magic") == OLE_MAGIC) & F.col("path").endswith(".xlsx"), F.lit(ERR_PASSWORD)
        ).when(~F.col("readable"), F.lit(ERR_INVALID))
        recorded = arrived.select(
            *VERSION_FIELDS, error.alias("error"), F.lit(batch_id).alias("batch_id")
        )
        earlier = self._earlier_arrivals(spark, batch_id)
        newest = current_versions(versions)
        if earlier is not None:
            known = current_versions(earlier.drop("error", "batch_id")).select(
                "path", F.struct("modified_at", "file_id").alias("_known")
            )
            newest = newest.join(known, "path", "left").where(
                F.col("_known").isNull() | (F.struct("modified_at", "file_id") > F.col("_known"))
            ).drop("_known")
        winners = newest.select(*VERSION_FIELDS).persist()
        # New versions have new ids, so their range prunes most stored rows at the scan; the joins
        # with the versions pick the exact ones.
        low, high = winners.agg(F.min("file_id"), F.max("file_id")).first()
        rows_source = self.lake.sheet_rows.where(F.col("file_id").between(low, high))
        batch_lake = RawLake(
            spark=spark,
            workbooks=winners,
            sheet_rows=rows_source,
            channels_frame=self.lake.channels_frame,
            statuses=self.lake.statuses,
        )
        silver = layers.orders(batch_lake, keep_lineage=True).select(
            F.col("_source_path").alias("path"), F.col("_file_id").alias("file_id"), *SILVER_COLUMNS
        ).withColumn("batch_id", F.lit(batch_id))
        self._write(silver, self.rows_path)
        written = self._read(spark, self.rows_path, ROWS_TABLE_SCHEMA).where(F.col("batch_id") == batch_id)
        contrib = written.drop("batch_id").groupBy("path", "file_id", SOURCE, YEAR, MONTH).agg(
            *five_counts(F.col(STATUS_NORMALIZED))
        ).withColumn("batch_id", F.lit(batch_id))
        self._write(contrib, self.contrib_path)
        # The arrival record commits the batch: rows written before it only become
        # live once their version is the latest arrival of its path.
        self._write(recorded, self.arrivals_path)
        winners.unpersist()
        self.current_metrics(spark).write.mode("overwrite").parquet(self.metrics_path)

    @staticmethod
    def _write(df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    def current_versions(self, spark: SparkSession) -> DataFrame:
        """Latest arrived version of each path, with the batch that brought it."""
        arrivals = self._read(spark, self.arrivals_path, ARRIVALS_SCHEMA)
        first_batch = arrivals.groupBy("file_id").agg(F.min("batch_id").alias("batch_id"))
        latest = current_versions(arrivals.drop("error", "batch_id")).select("path", "file_id")
        return latest.join(first_batch, "file_id")

    def current_rows(self, spark: SparkSession) -> DataFrame:
        """The live silver rows: those of each path's latest version, with the path."""
        rows = self._read(spark, self.rows_path, ROWS_TABLE_SCHEMA)
        live = rows.join(self.current_versions(spark), ["path", "file_id", "batch_id"], "left_semi")
        return live.select("path", *SILVER_COLUMNS)

    def current_metrics(self, spark: SparkSession) -> DataFrame:
        """Monthly per-source counts and rates of the live versions, summed from the
        per-version partial counts (no pass over the rows)."""
        contrib = self._read(spark, self.contrib_path, CONTRIB_SCHEMA)
        live = contrib.join(self.current_versions(spark), ["path", "file_id", "batch_id"], "left_semi")
        summed = live.groupBy(SOURCE, YEAR, MONTH).agg(
            *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]
        )
        return status_rates(summed.where(F.col("total_orders") > 0))


def workbook_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Workbook versions as a file stream over the Parquet listing files of `folder`
    (only those matching `file_glob` when given); new files are new arrivals."""
    reader = spark.readStream.schema(WORKBOOK_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def listing_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored workbook listing of `raw_dir` as a stream, be it one file or a folder of files."""
    listing = f"{raw_dir.rstrip('/')}/workbooks.parquet"
    return workbook_stream(spark, listing) if is_folder(spark, listing) else workbook_stream(spark, raw_dir, "workbooks.parquet")


def run_ingest(lake: RawLake, stream: DataFrame, root: str) -> WorkbookIngest:
    """Process everything available on `stream` into `root` and stop; a rerun with the
    same root resumes from its checkpoint."""
    sink = WorkbookIngest(lake, root)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def incremental_workbook_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the workbook listing through the upserting ingest and return the live
    silver rows with their workbook path."""
    lake = RawLake.read(spark, raw_dir)
    sink = run_ingest(lake, listing_stream(spark, raw_dir),
                      run_folder(spark, "ingest"))
    return sink.current_rows(spark)


def streaming_monthly_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the workbook listing and return the continuously maintained monthly
    per-source metrics."""
    lake = RawLake.read(spark, raw_dir)
    sink = run_ingest(lake, listing_stream(spark, raw_dir),
                      run_folder(spark, "stream-metrics"))
    return spark.read.parquet(sink.metrics_path).select(
        SOURCE, YEAR, MONTH, "total_orders", "delivered", "cancelled", "returned", "failed",
        "delivery_rate", "cancel_rate",
    ).orderBy(SOURCE, YEAR, MONTH)
