-- uses: decoded_messages
SELECT topic, topic_partition, count(*) AS records, min(topic_offset) AS min_offset, max(topic_offset) AS max_offset,
       count(*) FILTER (WHERE rejected) AS rejected, count(value) - count(DISTINCT value) AS repeated_values
FROM msg_flags GROUP BY topic, topic_partition
