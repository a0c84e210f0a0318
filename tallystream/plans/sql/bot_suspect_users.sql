WITH h AS (SELECT id_user, date_trunc('hour', visit_date) AS hour, count(*) AS n FROM visits
           WHERE id_user IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id_user ORDER BY n DESC, hour) AS k, sum(n) OVER (PARTITION BY id_user) AS total FROM h)
SELECT id_user, hour AS peak_hour, n AS peak_visits, CAST(total AS BIGINT) AS total_visits FROM r WHERE k = 1 AND n > 60
