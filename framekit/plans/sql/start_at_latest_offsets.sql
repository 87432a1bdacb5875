-- Rows at or past the log end of their partition: none, with the snapshot
-- taken from the whole archive.
SELECT a.key, a.value, a.topic, a."partition", a."offset", a."timestamp", a."timestampType", a.headers
FROM avro_topic a JOIN (SELECT "partition", max("offset") + 1 AS s FROM avro_topic GROUP BY "partition") e
  ON a."partition" = e."partition"
WHERE a."offset" >= e.s
