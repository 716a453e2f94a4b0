-- Typed flights from the feed: one per distinct kept msg_offset, split on every comma.
WITH m AS (SELECT DISTINCT ON (msg_offset) msg_offset, value, regexp_replace(value, '[\r\n]+$', '') AS line FROM flight_feed),
s AS (SELECT msg_offset, value, line, string_split(line, ',') AS p FROM m),
f AS (SELECT msg_offset, value, line, len(p) AS n,
             list_transform(p, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN x[2:length(x)-1] ELSE x END) AS q FROM s),
v AS (SELECT *, n = 19 AND regexp_matches(coalesce(q[1], ''), '^[+-]?[0-9]+$') AND regexp_matches(coalesce(q[2], ''), '^[+-]?[0-9]+$')
                AND regexp_matches(coalesce(q[3], ''), '^[+-]?[0-9]+$') AND regexp_matches(coalesce(q[4], ''), '^[+-]?[0-9]+$')
                AND q[9] <> '' AND q[16] <> '' AND q[17] <> '' AS ok FROM f)
SELECT msg_offset, TRY_CAST(trunc(CASE WHEN regexp_matches(q[1], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[1] AS DOUBLE) END) AS INTEGER) AS year, TRY_CAST(trunc(CASE WHEN regexp_matches(q[2], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[2] AS DOUBLE) END) AS INTEGER) AS month, TRY_CAST(trunc(CASE WHEN regexp_matches(q[3], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[3] AS DOUBLE) END) AS INTEGER) AS day_of_month, TRY_CAST(trunc(CASE WHEN regexp_matches(q[4], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[4] AS DOUBLE) END) AS INTEGER) AS day_of_week,
       CASE WHEN regexp_matches(q[5], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[5] AS DOUBLE) END AS dep_time, TRY_CAST(trunc(CASE WHEN regexp_matches(q[6], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[6] AS DOUBLE) END) AS INTEGER) AS crs_dep_time, CASE WHEN regexp_matches(q[7], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[7] AS DOUBLE) END AS arr_time, TRY_CAST(trunc(CASE WHEN regexp_matches(q[8], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[8] AS DOUBLE) END) AS INTEGER) AS crs_arr_time,
       q[9] AS carrier, TRY_CAST(trunc(CASE WHEN regexp_matches(q[10], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[10] AS DOUBLE) END) AS INTEGER) AS flight_num, CASE WHEN regexp_matches(q[11], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[11] AS DOUBLE) END AS actual_elapsed_time, CASE WHEN regexp_matches(q[12], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[12] AS DOUBLE) END AS crs_elapsed_time,
       CASE WHEN regexp_matches(q[13], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[13] AS DOUBLE) END AS air_time, CASE WHEN regexp_matches(q[14], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[14] AS DOUBLE) END AS arr_delay, CASE WHEN regexp_matches(q[15], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[15] AS DOUBLE) END AS dep_delay, q[16] AS origin, q[17] AS dest,
       TRY_CAST(trunc(CASE WHEN regexp_matches(q[18], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[18] AS DOUBLE) END) AS INTEGER) AS distance, TRY_CAST(trunc(CASE WHEN regexp_matches(q[19], '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(q[19] AS DOUBLE) END) AS INTEGER) AS cancelled
FROM v WHERE ok
