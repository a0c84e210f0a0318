SELECT l.id_location, l.city, l.id_country, count(*) AS views, count(DISTINCT s.id_user) AS viewers
FROM visits s JOIN locations l USING (id_location) GROUP BY 1, 2, 3
