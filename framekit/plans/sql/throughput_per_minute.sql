-- Distinct records, tombstones and bytes per topic and UTC minute.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM (SELECT * FROM avro_topic UNION ALL SELECT * FROM json_topic)
)
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS records,
       sum((value IS NULL)::BIGINT) AS tombstones,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM rec GROUP BY topic, date_trunc('minute', "timestamp")
