SELECT file_key, 's3://' || bucket || '/' || file_key AS uri FROM landed_files
