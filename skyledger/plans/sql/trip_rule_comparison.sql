-- Best total per (origin, via, dest) under each day rule, side by side.
WITH legs AS (
  SELECT origin, dest, CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay,
         year, month, day_of_month, day_of_week, dep_time,
         try(make_date(year, month, day_of_month)) AS dt
  FROM ontime WHERE cancelled IS NOT NULL AND cancelled <> 1 AND dep_time IS NOT NULL
), a AS (SELECT * FROM legs WHERE dep_time <= 1200), b AS (SELECT * FROM legs WHERE dep_time >= 1200),
w AS (SELECT origin, via, dest, min(total_delay) AS t FROM (SELECT a.origin, a.dest AS via, b.dest, a.arr_delay + b.arr_delay AS total_delay, a.year, a.month, a.day_of_month
FROM a JOIN b ON a.dest = b.origin AND abs(a.day_of_week - b.day_of_week) = 2) WHERE total_delay IS NOT NULL GROUP BY ALL),
c AS (SELECT origin, via, dest, min(total_delay) AS t FROM (SELECT a.origin, a.dest AS via, b.dest, a.arr_delay + b.arr_delay AS total_delay, a.year, a.month, a.day_of_month
FROM a JOIN b ON a.dest = b.origin AND b.dt = a.dt + 2) WHERE total_delay IS NOT NULL GROUP BY ALL)
SELECT coalesce(w.origin, c.origin) AS origin, coalesce(w.via, c.via) AS via, coalesce(w.dest, c.dest) AS dest,
       w.t AS weekday_total, c.t AS calendar_total
FROM w FULL OUTER JOIN c ON w.origin = c.origin AND w.via = c.via AND w.dest = c.dest
