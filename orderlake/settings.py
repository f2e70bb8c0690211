"""Fixed vocabularies of the order lake: column names, status spellings, date formats.

Everything here is data, not logic, so that a team can extend a channel's spelling or a
new header without touching the operators.
"""

from __future__ import annotations

# Canonical order columns as stored in the layers.
DATE = "Date"
SOURCE = "Source"
ORDER_ID = "Order_ID"
STATUS = "Status"
STATUS_NORMALIZED = "Status_Normalized"
REASON = "Reason_cancelled"
YEAR = "Year"
MONTH = "Month"
SOURCE_FILE = "_source_file"
SOURCE_PATH = "_source_path"
ROW_NO = "_row_no"

# The reserved name of the cross-source row in the metric tables.
ALL_SOURCES = "All"

# The four status categories the metrics count.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
FAILED = "Failed"
CATEGORIES = (DELIVERED, CANCELLED, RETURNED, FAILED)

# Status spellings of the sales channels (English and Vietnamese) and the category each
# one maps to. Matching is exact and case-sensitive.
STATUS_DICTIONARY: dict[str, str] = {
    "Delivered": DELIVERED,
    "Completed": DELIVERED,
    "Done": DELIVERED,
    "Success": DELIVERED,
    "Giao thành công": DELIVERED,
    "Cancel by cust.": CANCELLED,
    "Cancelled": CANCELLED,
    "Canceled": CANCELLED,
    "Cancel": CANCELLED,
    "Cancelled by customer": CANCELLED,
    "Đã hủy": CANCELLED,
    "Returned": RETURNED,
    "Return": RETURNED,
    "Refunded": RETURNED,
    "Hoàn trả": RETURNED,
    "Failed delivery": FAILED,
    "Failed": FAILED,
    "Delivery Failed": FAILED,
    "Giao thất bại": FAILED,
}

# Code points with the Unicode White_Space property; these are stripped from both ends of
# text cells (tab, line breaks, no-break space, the en/em spaces, ideographic space, ...).
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text date formats tried per file, in this order; the first one that fits any row of a
# file is used for the whole file. Each entry: name, pattern, and the group order of the
# pattern as (year, month, day) group numbers; a two-digit year is marked by `two_digit`.
DATE_FORMATS = (
    ("MM-dd-yy", r"^(\d{1,2})-(\d{1,2})-(\d{2})\z", (3, 1, 2), True),
    ("MM/dd/yy", r"^(\d{1,2})/(\d{1,2})/(\d{2})\z", (3, 1, 2), True),
    ("yyyy-MM-dd", r"^(\d{4})-(\d{1,2})-(\d{1,2})\z", (1, 2, 3), False),
    ("dd-MM-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})\z", (3, 2, 1), False),
    ("MM-dd-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})\z", (3, 1, 2), False),
)
FALLBACK_FORMAT = "fallback"
# Two-digit years up to this value are 20xx, the rest 19xx.
TWO_DIGIT_YEAR_PIVOT = 68
# ISO-shaped text accepted when no listed format fits a file.
ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?\z"

# Spreadsheet serial dates count days from this day; the fraction is the time of day.
SERIAL_EPOCH = "1899-12-30 00:00:00"

# Header names that carry the canonical fields, and the website channels' own spellings.
CANONICAL_HEADERS = ("Date", "Order ID", "Status", "Reason cancelled")
WEBSITE_ALIASES: dict[str, str] = {
    "Order Date": "Date",
    "Order No": "Order ID",
    "Order Status": "Status",
    "Cancel Reason": "Reason cancelled",
}

# Decoded cell columns of `sheet_rows` and the header that fills each role.
ROLE_COLUMNS: dict[str, str] = {
    "Date": "date",  # date_text / date_serial
    "Order ID": "order_ref",
    "Status": "status",
    "Reason cancelled": "reason",
    "Amount": "amount",
    "Buyer": "buyer_id",
    "SKU": "sku",
    "Tracking": "tracking_no",
    "Province": "province",
    "Note": "note",
}
# Field names of the canonical headers in DataFrames (no spaces).
FIELD_NAMES: dict[str, str] = {
    "Date": DATE,
    "Order ID": ORDER_ID,
    "Status": STATUS,
    "Reason cancelled": REASON,
}
# Extra header columns carried through the layers, in this order.
EXTRA_HEADERS = ("Amount", "Buyer", "SKU", "Tracking", "Province", "Note")

# The account that guest checkouts of all buyers share.
GUEST_BUYER = 900000000000001

# Data cells of a decoded row; a row whose cells are all null is blank.
DATA_CELLS = (
    "date_text", "date_serial", "order_ref", "status", "reason", "amount",
    "buyer_id", "sku", "tracking_no", "province", "note",
)

# Standard column order of the silver and gold layers (header spelling).
STANDARD_ORDER = (
    "Date", "Source", "Order ID", "Status", "Status_Normalized",
    "Reason cancelled", "Year", "Month",
)
# Columns every source's table gets before sources are combined.
REQUIRED_COLUMNS = ("Date", "Source", "Order ID", "Status", "Status_Normalized", "Year", "Month")

# Workbook container signatures (first four bytes in hex).
ZIP_MAGIC = "504b0304"
OLE_MAGIC = "d0cf11e0"

# Error classes of the tolerant workbook scan.
ERR_NOT_FOUND = "File not found"
ERR_PASSWORD = "File is password protected"
ERR_INVALID = "Invalid Excel format"
ERR_EMPTY = "File is empty"

# Channel profiles.
PROFILE_MARKETPLACE = "marketplace"
PROFILE_WEBSITE = "website"
PROFILE_GENERIC = "generic"

# Channel declarations are configuration; more than this is rejected.
MAX_CHANNELS = 10_000
