-- Visits per video, NULL as one group.
SELECT id_video, count(*) AS count FROM visits GROUP BY id_video
