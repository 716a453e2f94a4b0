-- Per-airport carrier ranking by total delay as numbered lines: origins ascending, worst first within one.
WITH stats AS (SELECT origin, carrier, CAST(sum(d) AS BIGINT) AS total_delay FROM (SELECT origin, carrier, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay)) GROUP BY origin, carrier),
ranked AS (SELECT origin, carrier, total_delay,
                  row_number() OVER (PARTITION BY origin ORDER BY total_delay, carrier) AS rank
           FROM stats QUALIFY rank <= 10)
SELECT CAST(row_number() OVER (ORDER BY origin, rank DESC) AS BIGINT) AS line_no,
       origin || chr(9) || carrier || '_' || CAST(total_delay AS VARCHAR) AS line
FROM ranked
