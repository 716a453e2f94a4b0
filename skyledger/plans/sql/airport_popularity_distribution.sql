-- Rank-frequency table of all airports with share and running share.
WITH traffic AS (SELECT airport, CAST(count(*) AS BIGINT) AS movements FROM (SELECT origin AS airport FROM ontime WHERE coalesce(cancelled <> 1, true) UNION ALL SELECT dest FROM ontime WHERE coalesce(cancelled <> 1, true)) GROUP BY airport),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY movements DESC, airport DESC) AS INT) AS rank, airport, movements,
         sum(movements) OVER () AS total
  FROM traffic
)
SELECT rank, airport, movements, movements / total AS share,
       sum(movements) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total AS cumulative_share
FROM ranked
