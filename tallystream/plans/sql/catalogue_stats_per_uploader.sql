WITH c AS (SELECT id_user AS uploader, upper(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, count(*) AS n
           FROM video GROUP BY 1, 2),
m AS (SELECT uploader, category, n, row_number() OVER (PARTITION BY uploader ORDER BY n DESC, category) AS k FROM c),
t AS (SELECT id_user AS uploader, count(*) AS videos, count(DISTINCT id_language) AS languages FROM video GROUP BY 1)
SELECT t.uploader, t.videos, t.languages, m.category AS main_category, m.n / t.videos AS main_share
FROM t JOIN m ON m.uploader = t.uploader AND m.k = 1
