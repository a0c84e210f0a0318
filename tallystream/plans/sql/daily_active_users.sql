SELECT CAST(visit_date AS DATE) AS day, count(DISTINCT id_user) AS active_users, count(*) AS visits,
       count(*) FILTER (WHERE id_user IS NULL) AS anonymous_visits
FROM visits WHERE visit_date IS NOT NULL GROUP BY 1
