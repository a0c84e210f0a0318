-- Contacts masked: the email's local part becomes its first character and ***;
-- every phone digit but the last two becomes #.
SELECT id_user,
       regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '^(.).*(@[^@]*)$', '\1***\2') AS email_masked,
       CASE WHEN phone_number IS NOT NULL THEN array_to_string(list_transform(string_split(phone_number, ''),
         lambda ch, i: CASE WHEN regexp_full_match(ch, '[0-9]')
                              AND length(regexp_replace(substring(phone_number, i + 1), '[^0-9]', '', 'g')) >= 2
                         THEN '#' ELSE ch END), '') END AS phone_masked,
       CAST(year(birth_date) AS INTEGER) AS birth_year, gender, id_country
FROM visitors
