WITH c AS (SELECT id_video, max(count) AS counter_total FROM video_count_changes WHERE id_video IS NOT NULL GROUP BY 1),
l AS (SELECT id_video, count(*) AS log_count FROM visits WHERE id_video IS NOT NULL GROUP BY 1)
SELECT coalesce(c.id_video, l.id_video) AS id_video, c.counter_total, l.log_count,
       coalesce(c.counter_total, 0) - coalesce(l.log_count, 0) AS diff
FROM c FULL OUTER JOIN l USING (id_video) WHERE c.counter_total IS DISTINCT FROM l.log_count
