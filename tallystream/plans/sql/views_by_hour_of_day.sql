SELECT upper(regexp_replace(v.category, '^\s+|\s+$', '', 'g')) AS category,
       CAST(hour(s.visit_date) AS INTEGER) AS hour_of_day, count(*) AS views
FROM visits s JOIN video v USING (id_video) WHERE s.visit_date IS NOT NULL GROUP BY 1, 2
