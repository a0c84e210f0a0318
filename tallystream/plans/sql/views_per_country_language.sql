-- Visits and distinct viewers per viewer home country and video language.
SELECT p.id_country, v.id_language, count(*) AS views, count(DISTINCT s.id_user) AS viewers
FROM visits s JOIN visitors p USING (id_user) JOIN video v USING (id_video)
GROUP BY 1, 2
