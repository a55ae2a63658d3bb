-- Quarantined rows without a rejection reason.
SELECT 'quarantine' AS layer, 'rejection_reason_completeness' AS check_name,
       CAST(count_if(rejection_reason IS NULL OR rejection_reason = '') AS BIGINT) AS failed,
       CASE WHEN count_if(rejection_reason IS NULL OR rejection_reason = '') > 0 THEN 'CRITICAL' ELSE 'PASS' END AS status
FROM quarantine_orders
