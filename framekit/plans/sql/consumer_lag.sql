-- Resume position against the log end and pending records of each partition.
WITH pos AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM offset_commits GROUP BY group_id, topic, "partition"
), recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (SELECT topic, "partition", "offset" FROM avro_topic
                                                    UNION ALL SELECT topic, "partition", "offset" FROM json_topic)
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end FROM recs GROUP BY topic, "partition"
)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.log_end,
       CASE WHEN e.log_end IS NULL THEN NULL ELSE greatest(e.log_end - p.committed_offset, 0) END AS lag,
       (SELECT count(*) FROM recs r WHERE r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= p.committed_offset) AS pending
FROM pos p LEFT JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
