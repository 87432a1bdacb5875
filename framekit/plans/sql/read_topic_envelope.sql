-- The archive as stored.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", headers FROM avro_topic
