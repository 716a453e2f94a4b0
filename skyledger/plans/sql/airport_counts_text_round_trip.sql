-- Airport counts written as text and read back equal the counts.
SELECT airport, CAST(count(*) AS BIGINT) AS movements FROM (SELECT origin AS airport FROM ontime WHERE coalesce(cancelled <> 1, true) UNION ALL SELECT dest FROM ontime WHERE coalesce(cancelled <> 1, true)) GROUP BY airport
