-- Per origin, the ten destinations with the lowest mean departure delay.
WITH stats AS (SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS total_delay,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
FROM (SELECT origin, dest, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay))
GROUP BY origin, dest)
SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_delay ASC, dest ASC) AS INT) AS rank,
       dest, flights, total_delay, mean_delay
FROM stats QUALIFY rank <= 10
