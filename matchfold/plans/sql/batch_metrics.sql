WITH kept AS (
  SELECT *,
    coalesce(TRY_CAST(Actual_Stake AS DOUBLE), 0) * coalesce(ActualRate, 0) AS t,
    (coalesce(TRY_CAST(Actual_Stake AS DOUBLE), 0) - coalesce(TRY_CAST(Winlost AS DOUBLE), 0)) * coalesce(ActualRate, 0) AS w,
    (Winlost IS NOT NULL AND NOT regexp_full_match(Winlost, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS bad
  FROM bet_rows
  WHERE SportId IN (1, 2, 5, 8, 9, 10, 15) AND Status IN ('WON', 'LOSE', 'DRAW')
),
rejected AS (SELECT DISTINCT file_key FROM kept WHERE bad),
accepted AS (SELECT * FROM kept WHERE file_key NOT IN (SELECT file_key FROM rejected)),
m AS (
  SELECT *,
    CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'fail'
         WHEN json_type(body, '$.Records') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.Records') = 0 THEN 'skip'
         ELSE 'records' END AS kind
  FROM queue_messages
),
e AS (
  SELECT message_id, receive_count, batch_id, received_at,
         unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS record_no
  FROM (SELECT *, json_extract(body, '$.Records[*]') AS recs FROM m WHERE kind = 'records')
),
fields AS (
  SELECT message_id, receive_count, batch_id, received_at, CAST(record_no AS INTEGER) AS record_no,
         json_extract_string(rec, '$.s3.bucket.name') AS bucket,
         json_extract_string(rec, '$.s3.object.key') AS raw_key,
         json_extract_string(rec, '$.eventTime') AS event_time,
         json_extract_string(rec, '$.eventName') AS event_name
  FROM e
),
classified AS (
  SELECT message_id, receive_count, batch_id, received_at, CAST(NULL AS INTEGER) AS record_no,
         CAST(NULL AS VARCHAR) AS bucket, CAST(NULL AS VARCHAR) AS object_key, CAST(NULL AS VARCHAR) AS event_name,
         kind AS status
  FROM m WHERE kind <> 'records'
  UNION ALL
  SELECT message_id, receive_count, batch_id, received_at, record_no, bucket,
         url_decode(replace(raw_key, '+', '%20')) AS object_key, event_name,
         CASE WHEN bucket IS NULL OR bucket = '' OR raw_key IS NULL OR raw_key = '' THEN 'fail' ELSE 'ok' END AS status
  FROM fields
),
routed AS (
  SELECT c.*,
         CASE WHEN c.object_key IS NULL THEN NULL WHEN strpos(c.object_key, '/') = 0 THEN 'fail'
              WHEN split_part(c.object_key, '/', 2) IN ('bets', 'odds', 'match_result') THEN split_part(c.object_key, '/', 2)
              ELSE 'other' END AS route,
         EXISTS (SELECT 1 FROM landed_files f WHERE f.bucket = c.bucket AND f.file_key = c.object_key) AS listed,
         c.object_key IN (SELECT file_key FROM rejected) AS is_rejected
  FROM classified c
),
checked AS (
  SELECT *,
    (status = 'fail') OR (status = 'ok' AND route = 'fail')
      OR (status = 'ok' AND route IN ('bets', 'odds', 'match_result')
          AND (NOT listed OR (route = 'bets' AND coalesce(is_rejected, false)))) AS record_failed
  FROM routed
),
deliveries AS (
  SELECT message_id, receive_count, batch_id, received_at, bool_or(record_failed) AS failed,
         CAST(count(*) FILTER (WHERE status = 'ok') AS INTEGER) AS records_ok
  FROM checked GROUP BY message_id, receive_count, batch_id, received_at
)
SELECT batch_id, CAST(count(*) AS INTEGER) AS deliveries, CAST(sum(records_ok) AS INTEGER) AS records_ok,
       CAST(count(*) FILTER (WHERE failed) AS INTEGER) AS failed,
       CAST(count(*) FILTER (WHERE failed AND receive_count >= 3) AS INTEGER) AS dead_letters,
       count(*) FILTER (WHERE failed AND receive_count >= 3) > 0 AS alarm
FROM deliveries GROUP BY batch_id
