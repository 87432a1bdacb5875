-- Per subject: version 1 for ingested-value, else the latest, with its id and type.
WITH chosen AS (
  SELECT subject, CASE WHEN subject = 'ingested-value' THEN 1 ELSE max(version) END AS version
  FROM schema_catalog GROUP BY subject
)
SELECT DISTINCT c.subject, c.version, s.schema_id, s.schema_type
FROM chosen c JOIN schema_catalog s ON s.subject = c.subject AND s.version = c.version
