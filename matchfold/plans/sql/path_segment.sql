WITH base_result AS (
SELECT file_key,
       CASE WHEN strpos(file_key, '/') > 0 THEN split_part(file_key, '/', 2) END AS segment,
       CASE WHEN strpos(file_key, '/') = 0 THEN 'fail'
            WHEN split_part(file_key, '/', 2) IN ('bets', 'odds', 'match_result') THEN split_part(file_key, '/', 2)
            ELSE 'other' END AS route
FROM landed_files
)
SELECT file_key, segment FROM base_result
