WITH u AS (SELECT p.id_user, l.id_language, CAST(('0x' || substr(md5('42:' || p.id_user), 1, 8)) AS BIGINT) AS h
           FROM visitors p LEFT JOIN (SELECT DISTINCT id_country, id_language FROM locations) l USING (id_country)),
g AS (SELECT id_language, count(*) AS n FROM video GROUP BY 1),
c AS (SELECT id_language, id_video, row_number() OVER (PARTITION BY id_language ORDER BY id_video) - 1 AS pos FROM video)
SELECT u.id_user, c.id_video FROM u LEFT JOIN g USING (id_language)
LEFT JOIN c ON c.id_language = u.id_language AND c.pos = u.h % g.n
