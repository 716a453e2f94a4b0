-- The ten carriers with the least mean arrival delay; the lesser code wins a tie.
WITH stats AS (SELECT carrier, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS total_delay,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
FROM (SELECT carrier, CAST(trunc(arr_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(arr_delay))
GROUP BY carrier)
SELECT CAST(row_number() OVER (ORDER BY mean_delay ASC, carrier ASC) AS INT) AS rank,
       carrier, flights, total_delay, mean_delay
FROM stats QUALIFY rank <= 10
