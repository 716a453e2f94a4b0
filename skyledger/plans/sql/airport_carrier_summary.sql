-- One display string per origin: its ten best carriers by mean departure delay as carrier=value,
-- value rounded half away from zero to hundredths with integer arithmetic.
WITH stats AS (SELECT origin, carrier, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS total_delay,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
FROM (SELECT origin, carrier, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay))
GROUP BY origin, carrier),
ranked AS (SELECT origin, carrier, flights, total_delay,
                  row_number() OVER (PARTITION BY origin ORDER BY mean_delay, carrier) AS rank
           FROM stats QUALIFY rank <= 10),
cents AS (SELECT *, (abs(total_delay) * 200 + flights) // (2 * flights) AS c FROM ranked)
SELECT origin,
       string_agg(carrier || '=' || CASE WHEN total_delay < 0 AND c > 0 THEN '-' ELSE '' END
                  || CAST(c // 100 AS VARCHAR) || '.' || lpad(CAST(c % 100 AS VARCHAR), 2, '0'), ' ' ORDER BY rank) AS carriers
FROM cents GROUP BY origin
