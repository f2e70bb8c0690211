-- Delivery and cancel rates of every source-month.
SELECT "Source", "Year", "Month",
  round(count(*) FILTER (WHERE "Status_Normalized" = 'Delivered') / count(*) * 100, 1) AS delivery_rate,
  round(count(*) FILTER (WHERE "Status_Normalized" = 'Cancelled') / count(*) * 100, 1) AS cancel_rate
FROM gold GROUP BY ALL ORDER BY ALL
