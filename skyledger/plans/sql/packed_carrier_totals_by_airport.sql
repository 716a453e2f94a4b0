-- Per origin, one line: origin, a tab, carrier_total items joined by commas in carrier order.
WITH stats AS (SELECT origin, carrier, CAST(sum(d) AS BIGINT) AS total_delay FROM (SELECT origin, carrier, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay)) GROUP BY origin, carrier)
SELECT origin, origin || chr(9) || string_agg(carrier || '_' || CAST(total_delay AS VARCHAR), ',' ORDER BY carrier COLLATE C) AS line
FROM stats GROUP BY origin
