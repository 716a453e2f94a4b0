-- Share of scheduled flights each carrier cancelled, per year.
SELECT year, carrier, CAST(count(*) AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled,
       count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancellation_rate
FROM ontime GROUP BY year, carrier
