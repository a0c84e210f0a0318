-- Stored newest totals plus the visit counts; NULL keys stay separate rows.
WITH s AS (SELECT id_video, max(count) AS count FROM video_count_changes GROUP BY 1),
i AS (SELECT id_video, count(*) AS count FROM visits GROUP BY 1)
SELECT id_video, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT * FROM s UNION ALL SELECT * FROM i) u WHERE id_video IS NOT NULL GROUP BY 1
UNION ALL SELECT id_video, count FROM s WHERE id_video IS NULL
UNION ALL SELECT id_video, count FROM i WHERE id_video IS NULL
