-- The ten busiest airports of each year.
WITH ends AS (
  SELECT year, origin AS airport FROM ontime WHERE coalesce(cancelled <> 1, true)
  UNION ALL SELECT year, dest FROM ontime WHERE coalesce(cancelled <> 1, true)
), traffic AS (SELECT year, airport, CAST(count(*) AS BIGINT) AS movements FROM ends GROUP BY year, airport)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY movements DESC, airport DESC) AS INT) AS rank,
       airport, movements
FROM traffic QUALIFY rank <= 10
