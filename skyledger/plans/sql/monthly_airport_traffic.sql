-- Movements of operated flights per airport and calendar month.
SELECT year, month, airport, CAST(count(*) AS BIGINT) AS movements
FROM (SELECT year, month, origin AS airport FROM ontime WHERE coalesce(cancelled <> 1, true)
      UNION ALL SELECT year, month, dest FROM ontime WHERE coalesce(cancelled <> 1, true))
GROUP BY year, month, airport
