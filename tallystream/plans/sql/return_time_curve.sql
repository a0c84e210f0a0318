WITH a AS (SELECT DISTINCT id_user, CAST(visit_date AS DATE) AS day FROM visits WHERE id_user IS NOT NULL AND visit_date IS NOT NULL),
o AS (SELECT id_user, day, row_number() OVER (PARTITION BY id_user ORDER BY day) AS k FROM a),
u AS (SELECT f.id_user, s.day IS NOT NULL AS came, coalesce(s.day, (SELECT max(day) FROM a)) - f.day AS t
      FROM o f LEFT JOIN o s ON s.id_user = f.id_user AND s.k = 2 WHERE f.k = 1),
r AS (SELECT t, count(*) FILTER (came) AS returned, sum(count(*)) OVER (ORDER BY t DESC) AS at_risk FROM u GROUP BY t),
p AS (SELECT t, returned, at_risk, 1 - returned / at_risk AS stay FROM r WHERE returned > 0)
SELECT CAST(t AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned, CAST(product(stay) OVER (ORDER BY t) AS DOUBLE) AS still_away FROM p
