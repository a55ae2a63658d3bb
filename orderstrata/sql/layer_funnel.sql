-- Bronze, rejected and Silver row counts with their shares.
WITH c AS (SELECT (SELECT count(*) FROM bronze_orders) AS b, (SELECT count(*) FROM silver_orders) AS s),
     r AS (SELECT b, s, greatest(b - s, 0) AS rej FROM c)
SELECT 'Bronze' AS stage, b AS rows, b * 100.0 / (b + rej + s) AS share FROM r WHERE b > 0
UNION ALL SELECT 'Rejected', rej, rej * 100.0 / (b + rej + s) FROM r WHERE b > 0
UNION ALL SELECT 'Silver', s, s * 100.0 / (b + rej + s) FROM r WHERE b > 0
UNION ALL SELECT 'Empty', 1, 100.0 FROM r WHERE b = 0
