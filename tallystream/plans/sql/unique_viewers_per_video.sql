SELECT id_video, count(*) AS views, count(DISTINCT id_user) AS viewers FROM visits WHERE id_video IS NOT NULL GROUP BY 1
