SELECT file_key, bucket, landed_at FROM landed_files
