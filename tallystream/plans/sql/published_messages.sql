-- Complete visits in the producer's wire format.
SELECT topic_partition, topic_offset,
       '{"id_user": ' || id_user || ', "id_video": ' || id_video || ', "id_device": ' || id_device
       || ', "id_location": ' || id_location || ', "visit_date": "' || strftime(visit_date, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN epoch_us(visit_date) % 1000000 <> 0
               THEN '.' || lpad(CAST(((epoch_us(visit_date) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || '"}' AS value
FROM visits
WHERE id_user IS NOT NULL AND id_video IS NOT NULL AND id_device IS NOT NULL AND id_location IS NOT NULL
  AND visit_date IS NOT NULL
