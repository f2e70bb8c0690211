"""Sinks: partitioned and flat Parquet / CSV tables, per-source datasets, JSON text.

Partitioned writes use dynamic partition overwrite, so a run replaces exactly the
partitions present in its rows and leaves the others; rerunning the same rows gives the
same table. Rows are clustered by the partition keys with the `rebalance` hint, which
gives about one file per partition while letting adaptive execution split a partition
that holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from orderlake.functions.text import slug
from orderlake.settings import MONTH, SOURCE, YEAR

DEFAULT_KEYS = (YEAR, MONTH)
#: Partitions that a task may write side by side. A task reads fewer stored files than this at Spark's default sizes.
OPEN_PARTITIONS = 64


def observed_rows(obs: Observation, written: DataFrame) -> int:
    """Rows counted by an observation during a write. When Spark proves the input empty
    it skips the observed node and no metrics arrive; a plain count answers then."""
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        return written.count()


def _clustered(df: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()) -> DataFrame:
    out = df.hint("rebalance", *keys)
    return out.sortWithinPartitions(*keys, *sort_by) if sort_by else out


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks keep a file open for each partition that they meet, up to `OPEN_PARTITIONS`,
    and needn't sort all their rows by partition first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def partitioned_parquet_write(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    sort_by: Sequence[str] = (),
    together: bool = False,
) -> int:
    """Write rows as Parquet with one folder per key value, replacing only the partitions
    present; rows with a null key are not written. Returns the number of rows written,
    observed during the write itself (no second pass).

    With `together`, rows of one key value already lie in few files, as those of a stored layer do, and
    are written where they are read, without a shuffle or a sort."""
    keys = list(keys)
    rows = df.dropna(subset=keys)
    obs = Observation("written")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = (
        (observed if together else _clustered(observed, keys, sort_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
    )
    with _unsorted_writes(df.sparkSession) if together else nullcontext():
        writer.parquet(path)
    return observed_rows(obs, rows)


def timestamp_text(col: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with the fraction (trailing zeros removed) only when non-zero."""
    c = F.col(col)
    micros = F.pmod(F.unix_micros(c.cast("timestamp")), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.when(micros != 0, F.concat(base, F.lit("."), frac)).otherwise(base)


def _csv_ready(df: DataFrame) -> DataFrame:
    ts = [f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    return df.withColumns({c: timestamp_text(c) for c in ts}) if ts else df


#: Options that both writing and reading need for a lossless round trip: values keep outer white
#: space, line breaks, quotes and backslashes.
CSV_OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _csv(writer):
    return writer.options(**CSV_OPTIONS)


def partitioned_csv_write(df: DataFrame, path: str, keys: Sequence[str] = DEFAULT_KEYS) -> int:
    """Write rows as CSV with a header in a monthly folder layout; input without the key
    columns is written flat. Outer white space and Unicode are kept; timestamps are
    written as 'yyyy-MM-dd HH:mm:ss[.fraction]'."""
    keys = list(keys)
    obs = Observation("written_csv")
    if not all(k in df.columns for k in keys):
        out = _csv_ready(df).observe(obs, F.count(F.lit(1)).alias("rows"))
        _csv(out.write.mode("overwrite")).csv(path)
        return observed_rows(obs, df)
    rows = _csv_ready(df.dropna(subset=keys)).observe(obs, F.count(F.lit(1)).alias("rows"))
    _csv(
        _clustered(rows, keys).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
    ).csv(path)
    return observed_rows(obs, df.dropna(subset=keys))


def flat_write(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an unpartitioned table that replaces any earlier one; undated rows stay."""
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        _csv(_csv_ready(df).write.mode("overwrite")).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def per_source_write(
    df: DataFrame, root: str, partition_by_date: bool = True, fmt: str = "parquet", keep_others: bool = False
) -> None:
    """Publish one dataset per source under its slug plus the combined `all_sources`,
    as one write partitioned by `dataset` (and by month when asked). With `keep_others`, Source
    is a partition too, so that `all_sources` keeps the sources that `df` lacks."""
    # Both copies come from one pass over `df`.
    tagged = df.withColumn("dataset", F.explode(F.array(slug(F.col(SOURCE)), F.lit("all_sources"))))
    keys = ["dataset", *([SOURCE] if keep_others else []), *([YEAR, MONTH] if partition_by_date else [])]
    if fmt == "parquet":
        partitioned_parquet_write(tagged, root, keys)
    else:
        partitioned_csv_write(tagged, root, keys)
