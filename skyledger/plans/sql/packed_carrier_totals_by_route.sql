-- Per route, one line: origin->dest, a tab, carrier_total items each followed by a comma.
WITH stats AS (SELECT origin, dest, carrier, CAST(sum(d) AS BIGINT) AS total_delay FROM (SELECT origin, dest, carrier, CAST(trunc(arr_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(arr_delay)) GROUP BY origin, dest, carrier)
SELECT origin, dest, origin || '->' || dest || chr(9) || string_agg(carrier || '_' || CAST(total_delay AS VARCHAR) || ',', '' ORDER BY carrier COLLATE C) AS line
FROM stats GROUP BY origin, dest
