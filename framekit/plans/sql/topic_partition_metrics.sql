-- Per topic partition: distinct records, replays, tombstones, bytes, ranges.
WITH rows AS (
  SELECT * FROM avro_topic UNION ALL SELECT * FROM json_topic
), rec AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
         any_value(key IS NULL) AS null_key, any_value(value IS NULL) AS null_value,
         any_value(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes,
         any_value("timestamp") AS ts
  FROM rows GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", count(*) AS records, sum(copies) - count(*) AS replayed,
       sum(null_key::BIGINT) AS null_keys, sum(null_value::BIGINT) AS null_values,
       sum(bytes)::BIGINT AS bytes, min("offset") AS min_offset, max("offset") AS max_offset,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM rec GROUP BY topic, "partition"
