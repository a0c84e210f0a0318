WITH w AS (
  SELECT id_video, time_bucket(INTERVAL 15 MINUTE, visit_date) - k * INTERVAL 15 MINUTE AS window_start
  FROM visits, range(4) t(k) WHERE id_video IS NOT NULL AND visit_date IS NOT NULL)
SELECT id_video, window_start, count(*) AS views FROM w GROUP BY 1, 2
