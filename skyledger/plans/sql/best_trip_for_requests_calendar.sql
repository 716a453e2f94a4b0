-- For each request, the least non-null total delay of a matching option on its date.
WITH legs AS (
  SELECT origin, dest, CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay,
         year, month, day_of_month, day_of_week, dep_time,
         try(make_date(year, month, day_of_month)) AS dt
  FROM ontime WHERE cancelled IS NOT NULL AND cancelled <> 1 AND dep_time IS NOT NULL
), a AS (SELECT * FROM legs WHERE dep_time <= 1200), b AS (SELECT * FROM legs WHERE dep_time >= 1200), options AS (SELECT a.origin, a.dest AS via, b.dest, a.arr_delay + b.arr_delay AS total_delay, a.year, a.month, a.day_of_month
FROM a JOIN b ON a.dest = b.origin AND b.dt = a.dt + 2),
req AS (SELECT request_id, upper(trim(origin, E' \t\n\r')) AS origin, upper(trim(via, E' \t\n\r')) AS via,
               upper(trim(dest, E' \t\n\r')) AS dest, trip_date FROM trip_requests)
SELECT r.request_id, r.origin, r.via, r.dest, r.trip_date,
       (SELECT min(o.total_delay) FROM options o
        WHERE o.origin = r.origin AND o.via = r.via AND o.dest = r.dest
          AND try(make_date(o.year, o.month, o.day_of_month)) = r.trip_date) AS total_delay
FROM req r
