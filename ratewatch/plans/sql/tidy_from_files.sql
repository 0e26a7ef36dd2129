-- uses: tidy_by_file
SELECT * EXCLUDE (file_name) FROM tidy_by_file
