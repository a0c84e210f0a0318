-- Decoded visits, one per topic position.
SELECT topic_partition, topic_offset, broker_time, id_user, id_video, id_device, id_location, visit_date FROM visits
