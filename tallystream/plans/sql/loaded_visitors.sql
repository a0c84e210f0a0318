SELECT * FROM visitors WHERE id_user IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL
  AND birth_date IS NOT NULL AND gender IS NOT NULL AND id_country IS NOT NULL
