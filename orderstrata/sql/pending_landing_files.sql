-- Landing files not recorded in the ledger.
SELECT file_id, path, file_name, modified_at FROM landing_files f
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.path = f.path)
