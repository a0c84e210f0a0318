WITH s AS (SELECT id_video, count(*) AS rows, max(count) AS served_max FROM video_views GROUP BY 1),
n AS (SELECT id_video, max(count) AS newest FROM video_count_changes GROUP BY 1),
r AS (SELECT s.*, n.newest, s.id_video IN (SELECT id_video FROM video) AS in_catalogue FROM s LEFT JOIN n USING (id_video))
SELECT id_video, rows, served_max, newest, in_catalogue FROM r
WHERE rows > 1 OR newest IS NULL OR served_max IS DISTINCT FROM newest OR NOT in_catalogue
