-- Records, newest broker time and commit delay of every micro-batch.
WITH r AS (SELECT DISTINCT topic_partition, topic_offset, broker_time FROM visit_messages),
b AS (SELECT DISTINCT * FROM ingest_batches),
held AS (SELECT DISTINCT b.id_batch, r.* FROM b JOIN r ON r.topic_partition = b.topic_partition
         AND r.topic_offset >= b.start_offset AND r.topic_offset < b.end_offset),
n AS (SELECT id_batch, count(*) AS records, max(broker_time) AS newest_broker_time FROM held GROUP BY 1)
SELECT c.id_batch, coalesce(records, 0) AS records, newest_broker_time,
       CAST(trunc((epoch_us(committed_at) - epoch_us(newest_broker_time))::DECIMAL(38, 0) / 1000) AS BIGINT) AS delay_ms
FROM (SELECT id_batch, max(committed_at) AS committed_at FROM b GROUP BY 1) c LEFT JOIN n ON n.id_batch = c.id_batch
