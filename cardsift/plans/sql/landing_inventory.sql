SELECT
    file_path, CASE WHEN file_path LIKE '%/%' THEN split_part(file_path, '/', 1) END AS folder,
    strlen(content) AS size_bytes, modified_at
FROM landing_files
