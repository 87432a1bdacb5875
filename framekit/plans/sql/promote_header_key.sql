-- The value of the last header named recKey as the key.
SELECT "partition", "offset",
       CASE WHEN len(list_filter(headers, lambda h: h.key = 'recKey')) > 0
            THEN list_filter(headers, lambda h: h.key = 'recKey')[-1].value END AS key,
       value
FROM avro_topic
