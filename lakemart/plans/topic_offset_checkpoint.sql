-- Largest offset per topic partition and the next starting offset.
SELECT topic, "partition", max("offset") AS last_offset, max("offset") + 1 AS next_offset
FROM topic_messages GROUP BY topic, "partition"
