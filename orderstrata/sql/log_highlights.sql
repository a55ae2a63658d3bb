-- Last 15 error-like lines among the last 500 of each log, plus the last 40 lines.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY line_no DESC) AS rn FROM task_logs
), h AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY line_no DESC) AS hn
  FROM r WHERE rn <= 500 AND regexp_matches(upper(line), 'ERROR|CRITICAL|EXCEPTION|SPARK|FAILED|JAVA|PYTHON')
)
SELECT log_id, 'highlight' AS kind, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM h WHERE hn <= 15
UNION ALL
SELECT log_id, 'tail', line_no, line FROM r WHERE rn <= 40
