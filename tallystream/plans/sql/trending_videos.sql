WITH d AS (SELECT id_video, CAST(visit_date AS DATE) AS day, count(*) AS views
           FROM visits WHERE id_video IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT d.id_video, d.day, d.views, coalesce(p.views, 0) AS prev_views, d.views - coalesce(p.views, 0) AS growth
      FROM d LEFT JOIN d p ON p.id_video = d.id_video AND p.day = d.day - INTERVAL 1 DAY),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY growth DESC, id_video) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, id_video, views, prev_views, growth FROM r WHERE rank <= 10
