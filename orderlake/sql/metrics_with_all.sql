-- Per-source monthly metrics plus an 'All' row per month summing the sources.
, counts AS (
  SELECT "Source", "Year", "Month", count(*) AS total_orders,
    count(*) FILTER (WHERE "Status_Normalized" = 'Delivered') AS delivered,
    count(*) FILTER (WHERE "Status_Normalized" = 'Cancelled') AS cancelled,
    count(*) FILTER (WHERE "Status_Normalized" = 'Returned') AS returned,
    count(*) FILTER (WHERE "Status_Normalized" = 'Failed') AS failed
  FROM gold GROUP BY ALL
), with_all AS (
  SELECT * FROM counts
  UNION ALL
  SELECT 'All', "Year", "Month", sum(total_orders), sum(delivered), sum(cancelled),
         sum(returned), sum(failed)
  FROM counts GROUP BY "Year", "Month"
)
SELECT "Source", "Year", "Month",
  CAST(total_orders AS BIGINT) AS total_orders, CAST(delivered AS BIGINT) AS delivered,
  CAST(cancelled AS BIGINT) AS cancelled, CAST(returned AS BIGINT) AS returned,
  CAST(failed AS BIGINT) AS failed,
  round(delivered / total_orders * 100, 1) AS delivery_rate,
  round(cancelled / total_orders * 100, 1) AS cancel_rate
FROM with_all ORDER BY "Source", "Year", "Month"
