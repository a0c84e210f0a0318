SELECT id_video, title FROM video
