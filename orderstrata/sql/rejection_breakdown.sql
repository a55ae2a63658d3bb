-- Quarantined rows per reason with layer totals.
SELECT rejection_reason, count(*) AS rows,
       (SELECT count(*) FROM quarantine_orders) AS total_rows,
       (SELECT count(DISTINCT rejection_reason) FROM quarantine_orders) AS reasons
FROM quarantine_orders WHERE rejection_reason IS NOT NULL
GROUP BY rejection_reason
