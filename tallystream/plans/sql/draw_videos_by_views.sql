-- Draw d takes the video whose running-count range holds h(d) mod S.
WITH t AS (SELECT id_video, count(*) AS count FROM visits WHERE id_video IS NOT NULL GROUP BY 1)
SELECT draw, id_video
FROM (SELECT range AS draw,
             CAST(('0x' || substr(md5('42:' || range), 1, 8)) AS BIGINT) % (SELECT sum(count) FROM t) AS pos
      FROM range(1000)) d
JOIN (SELECT id_video, count, sum(count) OVER (ORDER BY id_video) AS hi FROM t) w
  ON pos >= hi - count AND pos < hi
