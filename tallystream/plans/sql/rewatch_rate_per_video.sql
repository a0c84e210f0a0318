WITH p AS (SELECT id_video, id_user, count(*) AS n FROM visits
           WHERE id_video IS NOT NULL AND id_user IS NOT NULL GROUP BY 1, 2)
SELECT id_video, count(*) AS viewers, count(*) FILTER (WHERE n >= 2) AS repeat_viewers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS rewatch_rate
FROM p GROUP BY 1
