-- Departure delay statistics per origin and carrier.
SELECT origin, carrier, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS total_delay,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
FROM (SELECT origin, carrier, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay))
GROUP BY origin, carrier
