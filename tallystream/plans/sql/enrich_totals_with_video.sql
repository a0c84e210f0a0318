-- Per-video counts with every catalogue column.
SELECT t.id_video, t.count, v.id_user, v.title, v.id_language, v.category
FROM (SELECT id_video, count(*) AS count FROM visits GROUP BY id_video) t JOIN video v USING (id_video)
