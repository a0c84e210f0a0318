SELECT DISTINCT id_user, gender, id_country FROM visitors
