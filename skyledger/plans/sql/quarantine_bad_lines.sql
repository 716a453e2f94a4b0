-- Rejected feed messages with the first reason that applies.
WITH m AS (SELECT DISTINCT ON (msg_offset) msg_offset, value, regexp_replace(value, '[\r\n]+$', '') AS line FROM flight_feed),
s AS (SELECT msg_offset, value, line, string_split(line, ',') AS p FROM m),
f AS (SELECT msg_offset, value, line, len(p) AS n,
             list_transform(p, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN x[2:length(x)-1] ELSE x END) AS q FROM s),
v AS (SELECT *, n = 19 AND regexp_matches(coalesce(q[1], ''), '^[+-]?[0-9]+$') AND regexp_matches(coalesce(q[2], ''), '^[+-]?[0-9]+$')
                AND regexp_matches(coalesce(q[3], ''), '^[+-]?[0-9]+$') AND regexp_matches(coalesce(q[4], ''), '^[+-]?[0-9]+$')
                AND q[9] <> '' AND q[16] <> '' AND q[17] <> '' AS ok FROM f),
r AS (SELECT msg_offset, value,
             CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
                  WHEN lower(split_part(line, ',', 1)) = 'year' THEN 'header'
                  WHEN n < 19 THEN 'short' WHEN n > 19 THEN 'long'
                  WHEN NOT ok THEN 'bad_field' END AS reason FROM v)
SELECT msg_offset, value, reason FROM r WHERE reason IS NOT NULL
