-- The ten busiest airports; the greater code wins a tie.
WITH traffic AS (SELECT airport, CAST(count(*) AS BIGINT) AS movements FROM (SELECT origin AS airport FROM ontime WHERE coalesce(cancelled <> 1, true) UNION ALL SELECT dest FROM ontime WHERE coalesce(cancelled <> 1, true)) GROUP BY airport)
SELECT CAST(row_number() OVER (ORDER BY movements DESC, airport DESC) AS INT) AS rank, airport, movements
FROM traffic QUALIFY rank <= 10
