WITH i AS (SELECT CAST(id_user AS VARCHAR) || '_' || CAST(id_video AS VARCHAR) || '_' || CAST(id_device AS VARCHAR) || '_'
                  || CAST(id_location AS VARCHAR) || '_' || CAST(visit_date AS VARCHAR) AS id_visit,
                  id_user, id_video, id_device, id_location, visit_date FROM visits),
once AS (SELECT DISTINCT * FROM i WHERE id_visit IS NOT NULL)
SELECT id_visit, CAST(visit_date AS DATE) AS day, visit_date, o.id_user, o.id_video, o.id_device, o.id_location,
       upper(regexp_replace(p.gender, '^\s+|\s+$', '', 'g')) AS gender, year(p.birth_date) AS birth_year, p.id_country AS home_country,
       regexp_replace(v.title, '^\s+|\s+$', '', 'g') AS title, upper(regexp_replace(v.category, '^\s+|\s+$', '', 'g')) AS category,
       v.id_language, v.id_user AS uploader, d.device_type, d.os_family, l.city, l.id_country AS visit_country
FROM once o LEFT JOIN visitors p ON p.id_user = o.id_user LEFT JOIN video v ON v.id_video = o.id_video
LEFT JOIN device d ON d.id_device = o.id_device LEFT JOIN locations l ON l.id_location = o.id_location
