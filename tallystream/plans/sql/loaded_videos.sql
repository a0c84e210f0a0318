SELECT * FROM video WHERE id_video IS NOT NULL AND id_user IS NOT NULL AND title IS NOT NULL
  AND id_language IS NOT NULL AND category IS NOT NULL
