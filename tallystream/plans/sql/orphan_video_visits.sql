SELECT id_video, count(*) AS visits FROM visits
WHERE id_video IS NOT NULL AND id_video NOT IN (SELECT id_video FROM video) GROUP BY 1
