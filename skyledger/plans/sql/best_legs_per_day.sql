-- Per route and day, the least delay of a morning leg and of an afternoon leg.
WITH legs AS (
  SELECT origin, dest, CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay,
         year, month, day_of_month, day_of_week, dep_time,
         try(make_date(year, month, day_of_month)) AS dt
  FROM ontime WHERE cancelled IS NOT NULL AND cancelled <> 1 AND dep_time IS NOT NULL
), a AS (SELECT * FROM legs WHERE dep_time <= 1200), b AS (SELECT * FROM legs WHERE dep_time >= 1200)
SELECT origin, dest, year, month, day_of_month, day_of_week,
       min(CASE WHEN dep_time <= 1200 THEN arr_delay END) AS best_first_delay,
       min(CASE WHEN dep_time >= 1200 THEN arr_delay END) AS best_second_delay
FROM legs WHERE arr_delay IS NOT NULL
GROUP BY origin, dest, year, month, day_of_month, day_of_week
