WITH l AS (SELECT CAST(broker_time AS DATE) AS day,
                  epoch_us(CAST(broker_time AT TIME ZONE 'UTC' AS TIMESTAMP)) - epoch_us(visit_date) AS lag
           FROM visits WHERE visit_date IS NOT NULL)
SELECT day, count(*) AS visits, count(*) FILTER (WHERE lag > 3600000000) AS late,
       count(*) FILTER (WHERE lag > 86400000000) AS very_late, count(*) FILTER (WHERE lag < 0) AS ahead,
       CAST(trunc(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY 1
