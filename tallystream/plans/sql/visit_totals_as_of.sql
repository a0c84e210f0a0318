SELECT v.topic_partition, v.topic_offset, v.id_video, v.broker_time, max(c.count) AS total
FROM visits v LEFT JOIN video_count_changes c ON c.id_video = v.id_video AND c.commit_time <= v.broker_time
GROUP BY v.topic_partition, v.topic_offset, v.id_video, v.broker_time
