-- Monthly order counts and rates per source, over the gold orders.
SELECT "Source", "Year", "Month",
  count(*) AS total_orders,
  count(*) FILTER (WHERE "Status_Normalized" = 'Delivered') AS delivered,
  count(*) FILTER (WHERE "Status_Normalized" = 'Cancelled') AS cancelled,
  count(*) FILTER (WHERE "Status_Normalized" = 'Returned') AS returned,
  count(*) FILTER (WHERE "Status_Normalized" = 'Failed') AS failed,
  round(count(*) FILTER (WHERE "Status_Normalized" = 'Delivered') / count(*) * 100, 1) AS delivery_rate,
  round(count(*) FILTER (WHERE "Status_Normalized" = 'Cancelled') / count(*) * 100, 1) AS cancel_rate
FROM gold GROUP BY ALL ORDER BY ALL
