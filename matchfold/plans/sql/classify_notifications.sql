WITH m AS (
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
)
SELECT message_id, receive_count, batch_id, record_no, bucket, object_key, status FROM classified
