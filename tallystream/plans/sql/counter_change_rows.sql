SELECT id_video, count, commit_version, commit_time FROM video_count_changes
