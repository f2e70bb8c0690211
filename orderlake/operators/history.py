"""What changed between successive exports of the same workbooks, and orders that files share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators import layers
from orderlake.operators.metrics import COUNT_COLUMNS, five_counts
from orderlake.settings import DATE, MONTH, ORDER_ID, REASON, SOURCE, STATUS_NORMALIZED, YEAR
from orderlake.sources.raw import RawLake
from orderlake.sources.workbooks import layered_versions
from orderlake.storage import stored


def _version_rows(lake: RawLake, versions: DataFrame | None = None) -> DataFrame:
    """Silver rows of every readable version, replaced ones included, or of the given ones, with their `_file_id`."""
    bronze = layers.bronze_rows(lake, extras=(), files=layered_versions(lake) if versions is None else versions)
    return layers.silver_rows(lake, bronze, keep_lineage=True)


def _has_id() -> Column:
    return F.col(ORDER_ID).isNotNull() & (F.col(ORDER_ID) != "")


def metric_restatements(lake: RawLake) -> DataFrame:
    """How each source-month's order counts changed from one first of a month to the next.

    A version counts from the first snapshot after it was written until the one after its
    successor was. So each version's own counts are added once and taken away once, and their running sum is
    the state at each snapshot; no snapshot is computed anew. A successor that can't be read takes
    the counts away as well.

    Returns a row per Source, Year, Month and snapshot (a date) at which a count changed: the five counts
    then, and orders_change, by how much total_orders rose or fell.
    """
    first_seen = F.add_months(F.trunc("modified_at", "month"), 1)
    by_path = Window.partitionBy("path").orderBy("modified_at", "file_id")
    spans = lake.workbooks.select("path", "file_id", "modified_at", first_seen.alias("since")).select(
        F.col("file_id").alias("_file_id"), "since", F.lead("since").over(by_path).alias("until")
    ).where("until is null or until > since")
    counts = _version_rows(lake).groupBy("_file_id", SOURCE, YEAR, MONTH).agg(*five_counts(F.col(STATUS_NORMALIZED)))
    turns = F.explode(F.array(
        F.struct(F.col("since").alias("snapshot"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("snapshot"), F.lit(-1).alias("sign"))
    ))
    keys = (SOURCE, YEAR, MONTH)
    changes = counts.join(spans, "_file_id").select(*keys, *COUNT_COLUMNS, turns.alias("turn")).where("turn.snapshot is not null").groupBy(
        *keys, F.col("turn.snapshot").alias("snapshot")
    ).agg(*(F.sum(F.col(name) * F.col("turn.sign")).alias(name) for name in COUNT_COLUMNS))
    so_far = Window.partitionBy(*keys).orderBy("snapshot")
    return changes.where(" or ".join(f"{name} != 0" for name in COUNT_COLUMNS)).select(
        *keys, "snapshot", *(F.sum(name).over(so_far).alias(name) for name in COUNT_COLUMNS), F.col("total_orders").alias("orders_change")
    )


def status_progression(lake: RawLake) -> DataFrame:
    """How order statuses moved from each version of a workbook to its next readable one.

    Orders are matched by their id within a path; of an id's rows in one version the last counts. Orders that only one
    of two versions has are left out.

    Returns orders per Source, from_status and to_status (null is a status of its own), and their
    share in percent of the orders with that Source and from_status.
    """
    by_path = Window.partitionBy("path").orderBy("modified_at", "file_id")
    versions = layered_versions(lake).withColumn("next", F.lead("file_id").over(by_path)).withColumn("previous", F.lag("file_id").over(by_path))
    compared = versions.where("next is not null or previous is not null")
    statuses = _version_rows(lake, compared.drop("next", "previous")).where(_has_id()).groupBy(
        F.col("_file_id").alias("file_id"), SOURCE, ORDER_ID
    ).agg(F.struct(F.max_by(STATUS_NORMALIZED, "_row_no").alias("status")).alias("state"))
    # Each status meets that of the version before it under its own file, and that of the next one under the next file.
    none = F.lit(None).cast("struct<status: string>")
    ends = F.explode(F.array(
        F.struct(F.col("file_id").alias("later"), none.alias("before"), F.col("state").alias("after")),
        F.struct(F.col("next").alias("later"), F.col("state").alias("before"), none.alias("after")),
    ))
    met = statuses.join(compared.select("file_id", "next"), "file_id").select(SOURCE, ORDER_ID, ends.alias("end")).select(
        SOURCE, ORDER_ID, "end.*"
    ).where("later is not null").groupBy("later", SOURCE, ORDER_ID).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    moved = met.where("before is not null and after is not null").groupBy(
        SOURCE, F.col("before.status").alias("from_status"), F.col("after.status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("orders"))
    return moved.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy(SOURCE, "from_status")) * 100)


def order_states(lake: RawLake) -> DataFrame:
    """For each Source and Order_ID its latest row, first date and number of rows, in a form that merges.

    `latest` starts with what orders the rows: modified_at and file_id of the workbook, and row number."""
    files = lake.workbooks.select(F.col("file_id").alias("_file_id"), "modified_at")
    rows = layers.orders(lake, keep_lineage=True, extras=("Amount",)).where(_has_id()).join(files, "_file_id")
    latest = F.struct("modified_at", "_file_id", "_row_no", DATE, STATUS_NORMALIZED, REASON, "Amount")
    return rows.groupBy(SOURCE, ORDER_ID).agg(
        F.max(latest).alias("latest"), F.min(DATE).alias("first_date"), F.count(F.lit(1)).alias("occurrences")
    )


def merge_order_states(*states: DataFrame) -> DataFrame:
    """One state from those of different workbooks, in whatever order they come."""
    every = states[0]
    for more in states[1:]:
        every = every.unionByName(more)
    return every.groupBy(SOURCE, ORDER_ID).agg(
        F.max("latest").alias("latest"), F.min("first_date").alias("first_date"), F.sum("occurrences").alias("occurrences")
    )


def order_ledger(states: DataFrame) -> DataFrame:
    """One current record per order: the columns of its latest row (nulls stay), first_date and occurrences."""
    current = [F.col(f"latest.{name}") for name in (DATE, STATUS_NORMALIZED, REASON, "Amount")]
    return states.select(SOURCE, ORDER_ID, *current, "first_date", "occurrences")


def overlapping_workbooks(lake: RawLake) -> DataFrame:
    """Pairs of current workbooks, also of different sources, that hold the same orders.

    Orders that stand in the same set of workbooks are counted together before pairs are made, so copied
    exports give one pair and not one per order. These counts are stored, and so the rows are read only once.

    Returns path_a < path_b, shared_orders, orders_a, orders_b (distinct ids of each) and overlap, the percentage of the
    smaller workbook's orders that both hold.
    """
    held = layers.orders(lake, keep_lineage=True).where(_has_id()).select(F.col("_file_id").alias("file_id"), ORDER_ID).distinct()
    # Ids are dealt by their number: short rows shrink so much in a shuffle that its bytes don't tell what a task holds.
    sets = held.repartition(lake.row_partitions, ORDER_ID).groupBy(ORDER_ID).agg(F.array_sort(F.collect_list("file_id")).alias("files"))
    weighed = stored(sets.groupBy("files").agg(F.count(F.lit(1)).alias("orders")), "workbook-sets")
    sizes = weighed.select(F.explode("files").alias("file_id"), "orders").groupBy("file_id").agg(F.sum("orders").alias("orders"))
    books = sizes.join(lake.workbooks.select("file_id", "path"), "file_id")
    firsts = weighed.where(F.size("files") > 1).select("files", "orders", F.posexplode("files").alias("at", "one"))
    others = F.explode(F.slice("files", F.col("at") + 2, F.size("files")))
    pairs = firsts.select("one", others.alias("other"), "orders").groupBy("one", "other").agg(F.sum("orders").alias("shared_orders"))
    side = lambda name: books.select(F.col("file_id").alias(name), F.struct("path", "orders").alias(f"{name}_book"))
    books_of = ("one_book", "other_book")
    return pairs.join(side("one"), "one").join(side("other"), "other").select(
        F.least(*books_of).alias("a"), F.greatest(*books_of).alias("b"), "shared_orders"
    ).select(
        F.col("a.path").alias("path_a"), F.col("b.path").alias("path_b"), "shared_orders",
        F.col("a.orders").alias("orders_a"), F.col("b.orders").alias("orders_b"),
        (F.col("shared_orders") / F.least("a.orders", "b.orders") * 100).alias("overlap"),
    )
