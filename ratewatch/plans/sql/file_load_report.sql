-- uses: listed_entries, checked_files, loaded_rows
SELECT e.entry_no, e.file_name,
       CASE WHEN coalesce(e.file_name, '') = '' THEN 'no_file_name'
            WHEN f.file_name IS NULL THEN 'absent'
            WHEN fault IS NOT NULL THEN fault
            WHEN e.type IN ('prescribing', 'list_size') THEN 'loaded'
            ELSE 'unknown_type' END AS status,
       (SELECT count(*) FROM loaded_rows r WHERE r.entry_no = e.entry_no) AS n_rows,
       (SELECT count(*) FROM loaded_rows r WHERE r.entry_no = e.entry_no AND is_kept) AS n_kept
FROM listed_entries e LEFT JOIN checked_files f ON e.file_name = f.file_name
