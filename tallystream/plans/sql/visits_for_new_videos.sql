WITH incoming AS (SELECT n.id_video, v.title AS video, n.count
  FROM (SELECT id_video, max(count) AS count FROM video_count_changes WHERE id_video IS NOT NULL GROUP BY 1) n
  JOIN video v USING (id_video)),
keys AS (SELECT id_video FROM incoming WHERE id_video NOT IN (SELECT id_video FROM video_views WHERE id_video IS NOT NULL))
SELECT topic_partition, topic_offset, id_user, id_video, id_device, id_location, visit_date
FROM visits WHERE id_video IN (SELECT id_video FROM keys)
