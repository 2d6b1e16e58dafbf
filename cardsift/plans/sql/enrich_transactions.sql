-- uses: joined_records
SELECT * EXCLUDE (loaded_at, profiles_loaded_at, record_no) FROM joined_records
