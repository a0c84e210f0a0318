-- Insert-if-absent of the newest catalogue totals into the serving table.
WITH incoming AS (SELECT n.id_video, v.title AS video, n.count
  FROM (SELECT id_video, max(count) AS count FROM video_count_changes WHERE id_video IS NOT NULL GROUP BY 1) n
  JOIN video v USING (id_video))
SELECT id_video, video, count FROM video_views
UNION ALL SELECT * FROM incoming WHERE id_video NOT IN (SELECT id_video FROM video_views WHERE id_video IS NOT NULL)
