-- The visit fact log: position, the five fields and the composite id.
SELECT topic_partition, topic_offset, id_user, id_video, id_device, id_location, visit_date,
       CAST(id_user AS VARCHAR) || '_' || CAST(id_video AS VARCHAR) || '_' || CAST(id_device AS VARCHAR) || '_'
         || CAST(id_location AS VARCHAR) || '_' || CAST(visit_date AS VARCHAR) AS id_visit
FROM visits
