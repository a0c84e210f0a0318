-- Newest (largest) total per video in the change feed.
SELECT id_video, max(count) AS count FROM video_count_changes GROUP BY id_video
