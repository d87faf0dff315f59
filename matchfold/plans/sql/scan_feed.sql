SELECT * FROM bet_rows
WHERE file_key = (
  SELECT file_key FROM landed_files
  WHERE strpos(file_key, '/') > 0 AND split_part(file_key, '/', 2) = 'bets'
  ORDER BY landed_at, file_key LIMIT 1)
