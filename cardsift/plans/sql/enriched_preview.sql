-- uses: joined_records
SELECT record_no::INTEGER AS row_no, * EXCLUDE (loaded_at, profiles_loaded_at, record_no)
FROM joined_records
WHERE record_no <= 20
