-- Gold orders from the raw tables, written independently of the DataFrame code as a
-- cross-check: current version per path, readable source-folder workbooks, first sheet,
-- one row per decoded row, per-file text date format, trimmed fields, dictionary status,
-- undated rows and marketplace test orders dropped.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM workbooks)
  WHERE rn = 1
), prof AS (
  SELECT lower(folder) AS lf, arg_min(profile, channel_id) AS profile FROM channels GROUP BY 1
), files AS (
  SELECT c.file_id, c.path, c.header, c.sheet_names[1] AS first_sheet,
         split_part(c.path, '/', 2) AS "Source",
         coalesce(p.profile, 'generic') AS profile
  FROM cur c LEFT JOIN prof p ON p.lf = lower(split_part(c.path, '/', 2))
  WHERE c.magic = '504b0304' AND c.size_bytes > 0 AND c.header IS NOT NULL
    AND regexp_full_match(c.path, 'raw/[^/]+/[^/]+')
    AND NOT starts_with(split_part(c.path, '/', 2), '.')
    AND ends_with(c.path, '.xlsx')
), rows AS (
  SELECT DISTINCT r.file_id, r.row_no, r.date_text, r.date_serial, r.order_ref, r.status,
         r.reason, r.amount
  FROM sheet_rows r JOIN files f ON r.file_id = f.file_id AND r.sheet = f.first_sheet
), cand AS (
  SELECT file_id, row_no, date_text,
    CASE WHEN regexp_full_match(date_text, '(\d{1,2})-(\d{1,2})-(\d{2})') THEN TRY_CAST(printf('%04d-%02d-%02d',
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 3) AS INT) + CASE WHEN CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 3) AS INT) <= 68 THEN 2000 ELSE 1900 END,
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 1) AS INT), CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 2) AS INT)) AS DATE) END AS d0,
    CASE WHEN regexp_full_match(date_text, '(\d{1,2})/(\d{1,2})/(\d{2})') THEN TRY_CAST(printf('%04d-%02d-%02d',
      CAST(regexp_extract(date_text, '^(\d+)/(\d+)/(\d+)$', 3) AS INT) + CASE WHEN CAST(regexp_extract(date_text, '^(\d+)/(\d+)/(\d+)$', 3) AS INT) <= 68 THEN 2000 ELSE 1900 END,
      CAST(regexp_extract(date_text, '^(\d+)/(\d+)/(\d+)$', 1) AS INT), CAST(regexp_extract(date_text, '^(\d+)/(\d+)/(\d+)$', 2) AS INT)) AS DATE) END AS d1,
    CASE WHEN regexp_full_match(date_text, '(\d{4})-(\d{1,2})-(\d{1,2})') THEN TRY_CAST(printf('%04d-%02d-%02d',
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 1) AS INT),
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 2) AS INT), CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 3) AS INT)) AS DATE) END AS d2,
    CASE WHEN regexp_full_match(date_text, '(\d{1,2})-(\d{1,2})-(\d{4})') THEN TRY_CAST(printf('%04d-%02d-%02d',
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 3) AS INT),
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 2) AS INT), CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 1) AS INT)) AS DATE) END AS d3,
    CASE WHEN regexp_full_match(date_text, '(\d{1,2})-(\d{1,2})-(\d{4})') THEN TRY_CAST(printf('%04d-%02d-%02d',
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 3) AS INT),
      CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 1) AS INT), CAST(regexp_extract(date_text, '^(\d+)-(\d+)-(\d+)$', 2) AS INT)) AS DATE) END AS d4,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
         THEN TRY_CAST(replace(date_text, 'T', ' ') AS TIMESTAMP) END AS dfb
  FROM rows WHERE date_text IS NOT NULL
), fmt AS (
  SELECT file_id,
    CASE WHEN bool_or(d0 IS NOT NULL) THEN 0 WHEN bool_or(d1 IS NOT NULL) THEN 1
         WHEN bool_or(d2 IS NOT NULL) THEN 2 WHEN bool_or(d3 IS NOT NULL) THEN 3
         WHEN bool_or(d4 IS NOT NULL) THEN 4 ELSE -1 END AS fmt
  FROM cand GROUP BY file_id
), dated AS (
  SELECT f."Source", f.profile, r.*,
    list_contains(f.header, 'Date') OR (f.profile = 'website' AND list_contains(f.header, 'Order Date')) AS has_date,
    list_contains(f.header, 'Order ID') OR (f.profile = 'website' AND list_contains(f.header, 'Order No')) AS has_id,
    list_contains(f.header, 'Status') OR (f.profile = 'website' AND list_contains(f.header, 'Order Status')) AS has_status,
    list_contains(f.header, 'Reason cancelled') OR (f.profile = 'website' AND list_contains(f.header, 'Cancel Reason')) AS has_reason,
    list_contains(f.header, 'Amount') AS has_amount,
    CASE WHEN r.date_serial IS NOT NULL
         THEN TIMESTAMP '1899-12-30 00:00:00' + to_milliseconds(CAST(round(r.date_serial * 86400000) AS BIGINT))
         ELSE CASE m.fmt WHEN 0 THEN c.d0 WHEN 1 THEN c.d1 WHEN 2 THEN c.d2 WHEN 3 THEN c.d3
                         WHEN 4 THEN c.d4 WHEN -1 THEN c.dfb END END AS parsed
  FROM rows r JOIN files f USING (file_id)
  LEFT JOIN cand c ON c.file_id = r.file_id AND c.row_no = r.row_no
  LEFT JOIN fmt m ON m.file_id = r.file_id
), trimmed AS (
  SELECT "Source", profile,
    CASE WHEN has_date THEN CAST(parsed AS TIMESTAMP) END AS "Date",
    regexp_replace(CASE WHEN has_id THEN order_ref END, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS "Order_ID",
    regexp_replace(CASE WHEN has_status THEN status END, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS "Status",
    regexp_replace(CASE WHEN has_reason THEN reason END, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS "Reason_cancelled",
    CASE WHEN has_amount THEN amount END AS "Amount"
  FROM dated
), gold AS (
  SELECT "Date", "Source", "Order_ID", "Status",
    CASE WHEN "Status" = '' THEN NULL
         WHEN "Status" IN ('Delivered', 'Completed', 'Done', 'Success', 'Giao thành công') THEN 'Delivered'
         WHEN "Status" IN ('Cancel by cust.', 'Cancelled', 'Canceled', 'Cancel', 'Cancelled by customer', 'Đã hủy') THEN 'Cancelled'
         WHEN "Status" IN ('Returned', 'Return', 'Refunded', 'Hoàn trả') THEN 'Returned'
         WHEN "Status" IN ('Failed delivery', 'Failed', 'Delivery Failed', 'Giao thất bại') THEN 'Failed'
         ELSE "Status" END AS "Status_Normalized",
    "Reason_cancelled",
    CAST(year("Date") AS INTEGER) AS "Year", CAST(month("Date") AS INTEGER) AS "Month",
    "Amount"
  FROM trimmed
  WHERE "Date" IS NOT NULL
    AND NOT (profile = 'marketplace' AND ("Order_ID" IS NULL OR starts_with("Order_ID", 'TEST')))
)
