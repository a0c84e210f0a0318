SELECT id_video, id_user, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, id_language,
       upper(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category
FROM video
