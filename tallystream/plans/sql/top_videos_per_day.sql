WITH d AS (SELECT id_video, CAST(visit_date AS DATE) AS day, count(*) AS views
           FROM visits WHERE id_video IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, id_video) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, id_video, views FROM r WHERE rank <= 10
