-- The 20 per-video counts with the smallest ids.
SELECT id_video, count(*) AS count FROM visits WHERE id_video IS NOT NULL GROUP BY id_video ORDER BY id_video LIMIT 20
