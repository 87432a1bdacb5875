-- Magic byte, schema id and payload of every non-null key and value.
WITH sides AS (
  SELECT "partition", "offset", 'key' AS side, key AS b FROM avro_topic WHERE key IS NOT NULL
  UNION ALL
  SELECT "partition", "offset", 'value' AS side, value AS b FROM avro_topic WHERE value IS NOT NULL
), parts AS (
  SELECT "partition", "offset", side, b,
         CASE WHEN octet_length(b) >= 5 THEN ('0x' || substr(hex(b), 3, 8))::BIGINT END AS uid
  FROM sides
)
SELECT "partition", "offset", side, octet_length(b)::INTEGER AS length,
       CASE WHEN octet_length(b) >= 1 THEN ('0x' || substr(hex(b), 1, 2))::INTEGER END AS magic,
       (CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END)::INTEGER AS schema_id,
       CASE WHEN octet_length(b) >= 5 THEN unhex(substr(hex(b), 11)) END AS payload
FROM parts
