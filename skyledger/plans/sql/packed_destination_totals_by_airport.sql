-- Per origin, one line: origin, a tab, dest_total items joined by spaces in destination order.
WITH stats AS (SELECT origin, dest, CAST(sum(d) AS BIGINT) AS total_delay FROM (SELECT origin, dest, CAST(trunc(dep_delay) AS BIGINT) AS d FROM ontime WHERE coalesce(cancelled <> 1, true) AND isfinite(dep_delay)) GROUP BY origin, dest)
SELECT origin, origin || chr(9) || string_agg(dest || '_' || CAST(total_delay AS VARCHAR), ' ' ORDER BY dest COLLATE C) AS line
FROM stats GROUP BY origin
