WITH v AS (
  SELECT upper(regexp_replace(c.category, '^\s+|\s+$', '', 'g')) AS category,
         date_part('year', s.visit_date) - date_part('year', p.birth_date)
           - CASE WHEN (date_part('month', s.visit_date), date_part('day', s.visit_date))
                       < (date_part('month', p.birth_date), date_part('day', p.birth_date)) THEN 1 ELSE 0 END AS age
  FROM visits s JOIN visitors p USING (id_user) JOIN video c USING (id_video)
  WHERE s.visit_date IS NOT NULL),
b AS (
  SELECT CASE WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
              WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band, category
  FROM v)
SELECT age_band, category, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS share
FROM b GROUP BY 1, 2
