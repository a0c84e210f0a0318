-- Raw views per video, less resent copies, less visits of users with over 60 visits in one hour.
WITH h AS (SELECT id_user, date_trunc('hour', visit_date) AS hour, count(*) AS n FROM visits
           WHERE id_user IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2),
i AS (SELECT id_video, id_user IN (SELECT id_user FROM h WHERE n > 60) AS crawler,
             CASE WHEN id_user + id_video + id_device + id_location IS NULL OR visit_date IS NULL THEN 1
                  ELSE row_number() OVER (PARTITION BY id_user, id_video, id_device, id_location, visit_date) END AS k
      FROM visits WHERE id_video IS NOT NULL)
SELECT id_video, count(*) AS raw_views, count(*) FILTER (k > 1) AS resent_views,
       count(*) FILTER (k = 1 AND crawler) AS crawler_views, count(*) FILTER (k = 1 AND crawler IS NOT TRUE) AS views
FROM i GROUP BY id_video
