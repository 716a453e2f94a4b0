-- Per layover, the number of first/second leg pairs meeting there, in all and per day rule.
WITH legs AS (
  SELECT origin, dest, CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay,
         year, month, day_of_month, day_of_week, dep_time,
         try(make_date(year, month, day_of_month)) AS dt
  FROM ontime WHERE cancelled IS NOT NULL AND cancelled <> 1 AND dep_time IS NOT NULL
), a AS (SELECT * FROM legs WHERE dep_time <= 1200), b AS (SELECT * FROM legs WHERE dep_time >= 1200)
SELECT a.dest AS via, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE abs(a.day_of_week - b.day_of_week) = 2) AS BIGINT) AS weekday_pairs,
       CAST(count(*) FILTER (WHERE b.dt = a.dt + 2) AS BIGINT) AS calendar_pairs
FROM a JOIN b ON a.dest = b.origin
GROUP BY a.dest
