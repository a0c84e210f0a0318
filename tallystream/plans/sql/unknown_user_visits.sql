SELECT id_user, count(*) AS visits FROM visits
WHERE id_user IS NOT NULL AND id_user NOT IN (SELECT id_user FROM visitors) GROUP BY 1
