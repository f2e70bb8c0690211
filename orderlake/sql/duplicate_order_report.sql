-- Order ids repeated within a source.
SELECT "Source", "Order_ID", count(*) AS occurrences,
  count(DISTINCT "Year" * 12 + "Month") AS months,
  min("Date") AS first_date, max("Date") AS last_date
FROM gold WHERE "Order_ID" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
ORDER BY "Source", "Order_ID"
