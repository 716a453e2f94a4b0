-- Morning legs that can start a two-leg trip.
WITH legs AS (
  SELECT origin, dest, CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay,
         year, month, day_of_month, day_of_week, dep_time,
         try(make_date(year, month, day_of_month)) AS dt
  FROM ontime WHERE cancelled IS NOT NULL AND cancelled <> 1 AND dep_time IS NOT NULL
), a AS (SELECT * FROM legs WHERE dep_time <= 1200), b AS (SELECT * FROM legs WHERE dep_time >= 1200)
SELECT origin, dest, arr_delay, year, month, day_of_month, day_of_week FROM a
