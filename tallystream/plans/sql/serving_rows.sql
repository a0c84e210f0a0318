-- Serving rows: views per catalogue video with its title.
SELECT t.id_video, v.title AS video, t.count
FROM (SELECT id_video, count(*) AS count FROM visits GROUP BY id_video) t JOIN video v USING (id_video)
