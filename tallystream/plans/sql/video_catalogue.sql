SELECT id_video, id_user, title, id_language, category FROM video
