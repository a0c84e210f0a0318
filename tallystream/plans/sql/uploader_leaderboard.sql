WITH u AS (SELECT v.id_user AS uploader, count(*) AS views, count(DISTINCT s.id_video) AS videos_watched
           FROM visits s JOIN video v USING (id_video) GROUP BY 1)
SELECT uploader, views, videos_watched, row_number() OVER (ORDER BY views DESC, uploader) AS rank FROM u
