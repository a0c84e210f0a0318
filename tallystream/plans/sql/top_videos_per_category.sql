WITH t AS (
  SELECT upper(regexp_replace(v.category, '^\s+|\s+$', '', 'g')) AS category, s.id_video, v.title, count(*) AS views
  FROM visits s JOIN video v USING (id_video) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY views DESC, id_video) AS rank FROM t)
SELECT category, CAST(rank AS INTEGER) AS rank, id_video, title, views FROM r WHERE rank <= 5
