-- For each request, each leg's carrier with the least mean arrival delay before the day of the request.
WITH past AS (
  SELECT origin, dest, carrier, dep_time, CAST(trunc(arr_delay) AS BIGINT) AS d, try(make_date(year, month, day_of_month)) AS dt
  FROM ontime WHERE cancelled IS NOT NULL AND cancelled <> 1 AND isfinite(arr_delay)
), req AS (
  SELECT request_id, upper(trim(origin, E' \t\n\r')) AS origin, upper(trim(via, E' \t\n\r')) AS via,
         upper(trim(dest, E' \t\n\r')) AS dest, CAST(requested_at AS DATE) AS asked FROM trip_requests
), a AS (
  SELECT request_id, carrier, count(*) AS flights, CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
  FROM req r JOIN past p ON p.origin = r.origin AND p.dest = r.via AND dt < asked AND dep_time <= 1200 GROUP BY request_id, carrier
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY CAST(sum(d) AS DOUBLE) / count(*), carrier) = 1
), b AS (
  SELECT request_id, carrier, count(*) AS flights, CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
  FROM req r JOIN past p ON p.origin = r.via AND p.dest = r.dest AND dt < asked AND dep_time >= 1200 GROUP BY request_id, carrier
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY CAST(sum(d) AS DOUBLE) / count(*), carrier) = 1)
SELECT r.request_id, r.origin, r.via, r.dest, a.carrier AS first_carrier, a.flights AS first_flights,
       a.mean_delay AS first_mean_delay, b.carrier AS second_carrier, b.flights AS second_flights,
       b.mean_delay AS second_mean_delay, a.mean_delay + b.mean_delay AS expected_delay
FROM req r LEFT JOIN a USING (request_id) LEFT JOIN b USING (request_id)
