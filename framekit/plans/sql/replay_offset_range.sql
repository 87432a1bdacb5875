-- Offsets 1000 (inclusive) to 3000 (exclusive) of partitions 0, 1 and 2, once per record.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType", headers
FROM avro_topic WHERE "partition" IN (0, 1, 2) AND "offset" >= 1000 AND "offset" < 3000
