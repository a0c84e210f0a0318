SELECT DISTINCT id_video, id_language, category FROM video
