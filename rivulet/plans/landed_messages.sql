-- One row per distinct Kafka record (topic, partition, offset); copies are identical.
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", any_value("timestampType") AS "timestampType"
FROM messages
GROUP BY topic, "partition", "offset"
