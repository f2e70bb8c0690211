-- Order value per source and month from the Amount extra.
SELECT "Source", "Year", "Month",
  coalesce(sum("Amount"), 0) AS gross_value,
  coalesce(sum("Amount") FILTER (WHERE "Status_Normalized" = 'Delivered'), 0) AS delivered_value,
  coalesce(sum("Amount") FILTER (WHERE "Amount" < 0), 0) AS refunds,
  avg("Amount") AS avg_value,
  count("Amount") AS priced_orders
FROM gold GROUP BY ALL ORDER BY ALL
