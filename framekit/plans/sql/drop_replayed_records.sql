-- One row per topic record.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType", headers
FROM avro_topic
