-- Mean departure delay per origin and month, and its change on the same month a year earlier.
WITH months AS (
  SELECT origin, year, month, count(*) AS flights, CAST(sum(CAST(trunc(dep_delay) AS BIGINT)) AS BIGINT) AS total_delay
  FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay)
  GROUP BY origin, year, month)
SELECT m.origin, m.year, m.month, m.flights, m.total_delay, m.total_delay / CAST(m.flights AS DOUBLE) AS mean_delay,
       m.total_delay / CAST(m.flights AS DOUBLE) - b.total_delay / CAST(b.flights AS DOUBLE) AS change_on_year
FROM months m LEFT JOIN months b ON b.origin = m.origin AND b.month = m.month AND b.year = m.year - 1
