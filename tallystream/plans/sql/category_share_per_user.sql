WITH c AS (
  SELECT s.id_user, upper(regexp_replace(v.category, '^\s+|\s+$', '', 'g')) AS category, count(*) AS views
  FROM visits s JOIN video v USING (id_video) WHERE s.id_user IS NOT NULL GROUP BY 1, 2)
SELECT id_user, category, views, views / sum(views) OVER (PARTITION BY id_user) AS share FROM c
