-- Ten most frequent non-null keys per topic and their share of all records.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM (SELECT * FROM avro_topic UNION ALL SELECT * FROM json_topic)
), tot AS (SELECT topic, count(*) AS n FROM rec GROUP BY topic),
cnt AS (SELECT topic, key, count(*) AS records FROM rec WHERE key IS NOT NULL GROUP BY topic, key),
rk AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM cnt)
SELECT rk.topic, rk.rank::INTEGER AS rank, rk.key, rk.records, rk.records / tot.n AS share
FROM rk JOIN tot USING (topic) WHERE rk.rank <= 10
