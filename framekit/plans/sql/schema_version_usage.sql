-- Records per topic, side, framed schema id and UTC day.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM (SELECT * FROM avro_topic UNION ALL SELECT * FROM json_topic)
), sides AS (
  SELECT topic, "timestamp", 'key' AS side, key AS b FROM rec
  UNION ALL SELECT topic, "timestamp", 'value' AS side, value AS b FROM rec
), framed AS (
  SELECT topic, side, ('0x' || substr(hex(b), 3, 8))::BIGINT AS uid, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day
  FROM sides WHERE octet_length(b) >= 5 AND substr(hex(b), 1, 2) = '00'
)
SELECT topic, side,
       (CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END)::INTEGER AS schema_id,
       day, count(*) AS records,
       (CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END) IN (SELECT schema_id FROM schema_catalog) AS known
FROM framed GROUP BY ALL
