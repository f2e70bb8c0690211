-- Cancelled orders per month and stated reason ('' counts, null does not).
SELECT "Year", "Month", "Reason_cancelled", count(*) AS count
FROM gold
WHERE "Status_Normalized" = 'Cancelled' AND "Reason_cancelled" IS NOT NULL
GROUP BY ALL
ORDER BY "Year", "Month", count DESC, "Reason_cancelled"
