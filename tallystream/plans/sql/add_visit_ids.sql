-- Composite visit id: parts joined by underscores, NULL if a part is NULL;
-- the time prints without trailing fraction zeros.
SELECT topic_partition, topic_offset,
       CAST(id_user AS VARCHAR) || '_' || CAST(id_video AS VARCHAR) || '_' || CAST(id_device AS VARCHAR) || '_'
         || CAST(id_location AS VARCHAR) || '_' || CAST(visit_date AS VARCHAR) AS id_visit
FROM visits
