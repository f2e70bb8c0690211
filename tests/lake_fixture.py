"""A small raw lake built in memory for tests; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.sources.raw import RawLake

CHANNELS = [
    (1, "marketplace", "marketplace", None, None, dt.datetime(2020, 1, 1), True),
    (2, "webstore", "website", None, None, dt.datetime(2020, 1, 1), True),
    (3, "partner", "generic", None, None, dt.datetime(2020, 1, 1), True),
]
CANON = ["Date", "Order ID", "Status", "Reason cancelled", "Amount"]
WEB = ["Order Date", "Order No", "Order Status", "Cancel Reason"]
ZIP = "504b0304"
WORKBOOKS = [
    # file_id, path, size, modified_at, magic, sheets, header
    (1, "raw/marketplace/jan.xlsx", 10, dt.datetime(2024, 2, 1), ZIP, ["Orders"], CANON),
    (2, "raw/marketplace/jan.xlsx", 12, dt.datetime(2024, 3, 1), ZIP, ["Orders", "Summary"], CANON),
    (3, "raw/webstore/feb.xlsx", 10, dt.datetime(2024, 3, 2), ZIP, ["Sheet1"], WEB),
    (4, "raw/partner/text.xlsx", 10, dt.datetime(2024, 6, 1), ZIP, ["Orders"], CANON),
    (5, "raw/partner/broken.xlsx", 10, dt.datetime(2024, 6, 1), "0d4f7261", None, None),
    (6, "raw/.hidden/x.xlsx", 10, dt.datetime(2024, 6, 1), ZIP, ["Orders"], CANON),
    (7, "raw/Partner Jan.xlsx", 10, dt.datetime(2024, 6, 1), ZIP, ["Orders"], CANON),
    (8, "raw/partner/empty.xlsx", 10, dt.datetime(2024, 6, 1), ZIP, ["Orders"], CANON),
]
JAN_15 = 45306.0  # 2024-01-15
FEB_10 = 45332.25  # 2024-02-10 06:00
SHEET_ROWS = [
    # file_id, sheet, row_no, date_text, date_serial, order_ref, status, reason, amount
    (1, "Orders", 1, None, JAN_15, "OLD1", "Delivered", None, 1.0),  # superseded version
    (2, "Orders", 1, None, JAN_15, "A1", " Completed ", None, 10.0),
    (2, "Orders", 1, None, JAN_15, "A1", " Completed ", None, 10.0),  # repeated delivery
    (2, "Orders", 2, None, JAN_15, " TEST9", "Cancelled", "Changed mind", 5.0),  # test order
    (2, "Orders", 3, None, JAN_15, None, "Done", None, None),  # null id: marketplace drops it
    (2, "Orders", 4, None, JAN_15, "test3", "Cancel", " Too slow ", -5.0),  # lower-case stays
    (2, "Orders", 5, None, None, "A5", "Delivered", None, 1.0),  # no date
    (2, "Orders", 6, None, None, None, None, None, None),  # blank row
    (2, "Summary", 1, None, None, "TOTAL", None, None, 99.0),  # second sheet ignored
    (3, "Sheet1", 1, None, FEB_10, "W1", "Cancelled", "", 7.0),
    (3, "Sheet1", 2, None, FEB_10, "W2", "Pending", None, None),
    (4, "Orders", 1, "01/31/24", None, "P1", "Returned", None, 3.0),
    (4, "Orders", 2, "31/01/24", None, "P2", "Failed", None, 2.0),  # does not fit MM/dd/yy
    (4, "Orders", 3, "n/a", None, "P3", "Delivered", None, 4.0),
    (6, "Orders", 1, None, JAN_15, "H1", "Delivered", None, 1.0),
    (7, "Orders", 1, None, JAN_15, "R1", "Delivered", None, 1.0),
]


def small_lake(spark) -> RawLake:
    workbooks = spark.createDataFrame(
        WORKBOOKS,
        "file_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz, magic string, "
        "sheet_names array<string>, header array<string>",
    )
    rows = spark.createDataFrame(
        SHEET_ROWS,
        "file_id bigint, sheet string, row_no int, date_text string, date_serial double, "
        "order_ref string, status string, reason string, amount double",
    )
    for c, t in (("buyer_id", "bigint"), ("sku", "string"), ("tracking_no", "string"),
                 ("province", "string"), ("note", "string")):
        rows = rows.withColumn(c, F.lit(None).cast(t))
    channels = spark.createDataFrame(
        CHANNELS,
        "channel_id bigint, folder string, profile string, file_glob string, display_name string, "
        "declared_at timestamp_ntz, active boolean",
    )
    return RawLake(spark=spark, workbooks=workbooks, sheet_rows=rows, channels_frame=channels)
