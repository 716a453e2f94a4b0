-- Best-k rows of the mean-delay score tables for each lookup.
WITH a AS (SELECT origin, carrier AS member, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay FROM (SELECT origin, carrier, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay)) GROUP BY ALL),
d AS (SELECT origin, dest AS member, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay FROM (SELECT origin, dest, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay)) GROUP BY ALL),
r AS (SELECT origin, dest, carrier AS member, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay FROM (SELECT origin, dest, carrier, CAST(trunc(arr_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(arr_delay)) GROUP BY ALL),
t AS (
  SELECT 'carrier_by_airport' AS target, origin AS key, member, flights, mean_delay FROM a
  UNION ALL SELECT 'destination_by_airport', origin, member, flights, mean_delay FROM d
  UNION ALL SELECT 'carrier_by_route', origin || '->' || dest, member, flights, mean_delay FROM r
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY target, key ORDER BY mean_delay, member COLLATE C) AS INTEGER) AS rank FROM t
)
SELECT s.lookup_id, x.rank, x.member, x.flights, x.mean_delay
FROM score_lookups s JOIN ranked x
  ON x.target = s.target
 AND x.key = CASE WHEN s.target = 'carrier_by_route' THEN s.origin || '->' || s.dest ELSE s.origin END
WHERE x.rank <= s.k
