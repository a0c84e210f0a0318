WITH a AS (SELECT DISTINCT id_user, CAST(visit_date AS DATE) AS day FROM visits
           WHERE id_user IS NOT NULL AND visit_date IS NOT NULL),
f AS (SELECT id_user, min(day) AS first_day FROM a GROUP BY 1)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_users, count(*) FILTER (WHERE day > first_day) AS returning_users
FROM a JOIN f USING (id_user) GROUP BY 1
