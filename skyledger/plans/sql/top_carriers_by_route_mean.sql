-- Per directed route, the ten carriers with the lowest mean arrival delay.
WITH stats AS (SELECT origin, dest, carrier, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS total_delay,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
FROM (SELECT origin, dest, carrier, CAST(trunc(arr_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(arr_delay))
GROUP BY origin, dest, carrier)
SELECT origin, dest, CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY mean_delay ASC, carrier ASC) AS INT) AS rank,
       carrier, flights, total_delay, mean_delay
FROM stats QUALIFY rank <= 10
