-- The record with the greatest offset per partition and key; tombstones delete.
WITH last AS (
  SELECT "partition", key, max("offset") AS "offset" FROM avro_topic WHERE key IS NOT NULL GROUP BY "partition", key
)
SELECT DISTINCT a."partition", a.key, a."offset", a.value, a."timestamp"
FROM avro_topic a JOIN last l ON a."partition" = l."partition" AND a.key = l.key AND a."offset" = l."offset"
WHERE a.value IS NOT NULL
