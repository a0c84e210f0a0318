WITH i AS (SELECT topic_offset,
                  CAST(id_user AS VARCHAR) || '_' || CAST(id_video AS VARCHAR) || '_' || CAST(id_device AS VARCHAR) || '_'
                  || CAST(id_location AS VARCHAR) || '_' || CAST(visit_date AS VARCHAR) AS id_visit FROM visits)
SELECT id_visit, count(*) AS copies, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM i WHERE id_visit IS NOT NULL GROUP BY 1 HAVING count(*) > 1
