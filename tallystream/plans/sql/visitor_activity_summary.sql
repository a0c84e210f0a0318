SELECT id_user, count(*) AS visits, count(DISTINCT id_video) AS videos, min(visit_date) AS first_visit,
       max(visit_date) AS last_visit, count(DISTINCT CAST(visit_date AS DATE)) AS active_days
FROM visits WHERE id_user IS NOT NULL GROUP BY 1
