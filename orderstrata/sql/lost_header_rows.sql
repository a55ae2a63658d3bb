-- First lines that hold a header keyword inside a longer word only. Cells are split at commas outside quotes.
WITH first AS (
  SELECT file_id, file_name AS source_file, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS text
  FROM landing_lines JOIN landing_files USING (file_id) WHERE line_no = 1 AND lower(file_name) LIKE '%.csv'
)
SELECT file_id, source_file,
       [CASE WHEN c[2:] LIKE '"%"' THEN replace(c[3:-2], '""', '"') ELSE c[2:] END
        FOR c IN regexp_extract_all(',' || text, ',("([^"]|"")*"|[^,]*)')] AS cells
FROM first
WHERE regexp_matches(lower(text), 'id|order|date|revenue|product|amount')
  AND NOT regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}])(id|order|date|revenue|product|amount)($|[^\p{L}\p{Nd}])')
