WITH v AS (SELECT id_user, id_video, visit_date,
                  CASE WHEN lag(visit_date) OVER (PARTITION BY id_user ORDER BY visit_date) IS NULL
                         OR visit_date - lag(visit_date) OVER (PARTITION BY id_user ORDER BY visit_date) > INTERVAL 30 MINUTE
                       THEN 1 ELSE 0 END AS is_start
           FROM visits WHERE id_user IS NOT NULL AND visit_date IS NOT NULL),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY id_user ORDER BY visit_date ROWS UNBOUNDED PRECEDING) AS n FROM v)
SELECT id_user, min(visit_date) AS session_start, max(visit_date) AS session_end, count(*) AS visits,
       count(DISTINCT id_video) AS videos, CAST(floor(epoch(max(visit_date) - min(visit_date))) AS BIGINT) AS duration_seconds
FROM s GROUP BY id_user, n
