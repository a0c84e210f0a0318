SELECT id_video, CAST(visit_date AS DATE) AS day, count(*) AS views
FROM visits WHERE id_video IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2
