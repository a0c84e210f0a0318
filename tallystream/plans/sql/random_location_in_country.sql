WITH u AS (SELECT id_user, id_country, CAST(('0x' || substr(md5('42:' || id_user), 1, 8)) AS BIGINT) AS h FROM visitors),
g AS (SELECT id_country, count(*) AS n FROM locations GROUP BY 1),
c AS (SELECT id_country, id_location, row_number() OVER (PARTITION BY id_country ORDER BY id_location) - 1 AS pos FROM locations)
SELECT u.id_user, c.id_location FROM u LEFT JOIN g USING (id_country)
LEFT JOIN c ON c.id_country = u.id_country AND c.pos = u.h % g.n
