SELECT coalesce(d.device_type, 'unknown') AS device_type, count(*) AS views, count(DISTINCT s.id_user) AS viewers
FROM visits s LEFT JOIN device d USING (id_device) GROUP BY 1
