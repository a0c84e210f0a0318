WITH r AS (SELECT DISTINCT id_video, commit_version, count FROM video_count_changes WHERE id_video IS NOT NULL)
SELECT a.id_video, a.commit_version, a.count,
       (SELECT max(b.count) FROM r b WHERE b.id_video = a.id_video AND b.commit_version < a.commit_version) AS previous_max
FROM r a
WHERE a.count < (SELECT max(b.count) FROM r b WHERE b.id_video = a.id_video AND b.commit_version < a.commit_version)
