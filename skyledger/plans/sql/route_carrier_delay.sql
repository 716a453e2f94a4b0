-- Arrival delay statistics per directed route and carrier.
SELECT origin, dest, carrier, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS total_delay,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
FROM (SELECT origin, dest, carrier, CAST(trunc(arr_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(arr_delay))
GROUP BY origin, dest, carrier
