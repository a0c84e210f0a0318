-- Draw d takes the visitor numbered h(d) mod N in id order.
SELECT draw, id_user
FROM (SELECT range AS draw,
             CAST(('0x' || substr(md5('42:' || range), 1, 8)) AS BIGINT) % (SELECT count(*) FROM visitors) AS pos
      FROM range(1000)) d
JOIN (SELECT id_user, row_number() OVER (ORDER BY id_user) - 1 AS pos FROM visitors) v USING (pos)
