-- Change of each source's monthly metrics against the previous calendar month, by a
-- self-join on the month index (a missing month gives nulls).
, counts AS (
  SELECT "Source", "Year", "Month", count(*) AS total_orders,
    count(*) FILTER (WHERE "Status_Normalized" = 'Delivered') AS delivered,
    count(*) FILTER (WHERE "Status_Normalized" = 'Cancelled') AS cancelled
  FROM gold GROUP BY ALL
), with_all AS (
  SELECT * FROM counts
  UNION ALL
  SELECT 'All', "Year", "Month", sum(total_orders), sum(delivered), sum(cancelled)
  FROM counts GROUP BY "Year", "Month"
), m AS (
  SELECT *, "Year" * 12 + "Month" - 1 AS idx,
    round(delivered / total_orders * 100, 1) AS delivery_rate,
    round(cancelled / total_orders * 100, 1) AS cancel_rate
  FROM with_all
)
SELECT c."Source", c."Year", c."Month",
  CASE WHEN b.total_orders <> 0 THEN (c.total_orders - b.total_orders) / b.total_orders * 100 END AS total_pct,
  CASE WHEN b.delivered <> 0 THEN (c.delivered - b.delivered) / b.delivered * 100 END AS delivered_pct,
  CASE WHEN b.cancelled <> 0 THEN (c.cancelled - b.cancelled) / b.cancelled * 100 END AS cancelled_pct,
  c.delivery_rate - b.delivery_rate AS delivery_pts,
  c.cancel_rate - b.cancel_rate AS cancel_pts
FROM m c LEFT JOIN m b ON b."Source" = c."Source" AND b.idx = c.idx - 1
ORDER BY c."Source", c."Year", c."Month"
