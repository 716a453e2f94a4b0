-- Per directed route, operated flights with a finite arrival delay and the share under 15 minutes late.
SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE arr_delay < 15) AS BIGINT) AS on_time,
       count(*) FILTER (WHERE arr_delay < 15) / count(*) AS on_time_share
FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(arr_delay)
GROUP BY origin, dest
