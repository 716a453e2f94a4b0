-- Connections of 30 to 180 minutes per layover airport, and those that a late arrival missed.
WITH flown AS (
  SELECT *, date_diff('day', DATE '1970-01-01', make_date(year, month, day_of_month)) * 1440 AS day
  FROM ontime WHERE coalesce(cancelled <> 1, true)),
arrivals AS (
  SELECT dest AS via, CAST(trunc(arr_delay) AS BIGINT) AS late,
         day + crs_arr_time // 100 * 60 + crs_arr_time % 100
           + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS due
  FROM flown WHERE isfinite(arr_delay) AND crs_arr_time IS NOT NULL),
departures AS (
  SELECT origin AS via, CAST(trunc(dep_delay) AS BIGINT) AS late,
         day + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS due
  FROM flown WHERE isfinite(dep_delay))
SELECT a.via, count(*) AS connections,
       count(*) FILTER (WHERE a.due + a.late > d.due + d.late) AS missed,
       count(*) FILTER (WHERE a.due + a.late > d.due + d.late) / CAST(count(*) AS DOUBLE) AS missed_share
FROM arrivals a JOIN departures d ON a.via = d.via AND d.due BETWEEN a.due + 30 AND a.due + 180
GROUP BY a.via
