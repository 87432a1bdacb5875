-- Gaps between neighbouring distinct offsets of each topic partition.
WITH o AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (SELECT topic, "partition", "offset" FROM avro_topic
                                                    UNION ALL SELECT topic, "partition", "offset" FROM json_topic)
), n AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM o
)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM n WHERE prev IS NOT NULL AND "offset" > prev + 1
