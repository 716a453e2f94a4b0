-- 2007 counts updated by 2008 counts; each airport keeps its latest value.
WITH ends AS (
  SELECT year, origin AS airport FROM ontime WHERE coalesce(cancelled <> 1, true)
  UNION ALL SELECT year, dest FROM ontime WHERE coalesce(cancelled <> 1, true)
), old AS (SELECT airport, CAST(count(*) AS BIGINT) AS movements FROM ends WHERE year = 2007 GROUP BY airport),
new AS (SELECT airport, CAST(count(*) AS BIGINT) AS movements FROM ends WHERE year = 2008 GROUP BY airport)
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE airport NOT IN (SELECT airport FROM new)
