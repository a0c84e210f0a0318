WITH a AS (SELECT DISTINCT id_user, CAST(date_trunc('week', visit_date) AS DATE) AS week FROM visits
           WHERE id_user IS NOT NULL AND visit_date IS NOT NULL),
c AS (SELECT id_user, min(week) AS cohort_week FROM a GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
u AS (SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
      FROM a JOIN c USING (id_user) GROUP BY 1, 2)
SELECT u.cohort_week, u.week_offset, u.users, n.cohort_size, u.users / n.cohort_size AS retention FROM u JOIN n USING (cohort_week)
