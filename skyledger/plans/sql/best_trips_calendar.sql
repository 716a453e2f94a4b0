-- Per (origin, via, dest), the option with the least total delay; earliest first-leg date on ties.
WITH legs AS (
  SELECT origin, dest, CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay,
         year, month, day_of_month, day_of_week, dep_time,
         try(make_date(year, month, day_of_month)) AS dt
  FROM ontime WHERE cancelled IS NOT NULL AND cancelled <> 1 AND dep_time IS NOT NULL
), a AS (SELECT * FROM legs WHERE dep_time <= 1200), b AS (SELECT * FROM legs WHERE dep_time >= 1200), options AS (SELECT a.origin, a.dest AS via, b.dest, a.arr_delay + b.arr_delay AS total_delay, a.year, a.month, a.day_of_month
FROM a JOIN b ON a.dest = b.origin AND b.dt = a.dt + 2)
SELECT origin, via, dest, total_delay, year, month, day_of_month FROM options
WHERE total_delay IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin, via, dest ORDER BY total_delay, year, month, day_of_month) = 1
