SELECT v.id_language, upper(regexp_replace(v.category, '^\s+|\s+$', '', 'g')) AS category,
       count(*) AS views, count(DISTINCT s.id_video) AS videos
FROM visits s JOIN video v USING (id_video) GROUP BY 1, 2
