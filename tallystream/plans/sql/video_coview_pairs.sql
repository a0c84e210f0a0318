WITH b AS (SELECT DISTINCT id_user, CAST(visit_date AS DATE) AS day, id_video FROM visits
           WHERE id_user IS NOT NULL AND id_video IS NOT NULL AND visit_date IS NOT NULL),
k AS (SELECT id_user, day FROM b GROUP BY 1, 2 HAVING count(*) <= 100),
s AS (SELECT b.* FROM b JOIN k USING (id_user, day))
SELECT x.id_video AS video_a, y.id_video AS video_b, count(*) AS baskets
FROM s x JOIN s y ON x.id_user = y.id_user AND x.day = y.day AND x.id_video < y.id_video
GROUP BY 1, 2 HAVING count(*) >= 2
