-- uses: loaded_rows
SELECT practice_code, month, list_size FROM loaded_rows WHERE type = 'list_size'
