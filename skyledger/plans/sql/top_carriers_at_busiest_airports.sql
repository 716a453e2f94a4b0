-- Best ten carriers by mean departure delay at each of the ten busiest airports.
WITH traffic AS (SELECT airport, CAST(count(*) AS BIGINT) AS movements FROM (SELECT origin AS airport FROM ontime WHERE coalesce(cancelled <> 1, true) UNION ALL SELECT dest FROM ontime WHERE coalesce(cancelled <> 1, true)) GROUP BY airport),
busiest AS (SELECT CAST(row_number() OVER (ORDER BY movements DESC, airport DESC) AS INT) AS airport_rank, airport
            FROM traffic QUALIFY airport_rank <= 10),
stats AS (SELECT origin, carrier, CAST(count(*) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS total_delay,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_delay
FROM (SELECT origin, carrier, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay))
GROUP BY origin, carrier),
ranked AS (SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_delay, carrier) AS INT) AS rank,
                  carrier, flights, total_delay, mean_delay FROM stats QUALIFY rank <= 10)
SELECT b.airport_rank, r.origin, r.rank, r.carrier, r.flights, r.total_delay, r.mean_delay
FROM busiest b JOIN ranked r ON r.origin = b.airport
