-- One row per composite visit id with its five fields.
WITH i AS (SELECT CAST(id_user AS VARCHAR) || '_' || CAST(id_video AS VARCHAR) || '_' || CAST(id_device AS VARCHAR) || '_'
                  || CAST(id_location AS VARCHAR) || '_' || CAST(visit_date AS VARCHAR) AS id_visit,
                  id_user, id_video, id_device, id_location, visit_date FROM visits)
SELECT DISTINCT * FROM i WHERE id_visit IS NOT NULL
