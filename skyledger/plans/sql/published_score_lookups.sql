-- Best-k rows of the loaded score tables for each lookup.
WITH l AS (
  SELECT line_id, dialect, trim(split_part(line, chr(9), 1)) AS key,
         substr(line, strpos(line, chr(9)) + 1) AS list
  FROM score_exports WHERE strpos(line, chr(9)) > 0
), i AS (
  SELECT line_id, dialect, key, unnest(string_split(list, CASE WHEN dialect = 'destination_by_airport' THEN ' ' ELSE ',' END)) AS item,
         generate_subscripts(string_split(list, CASE WHEN dialect = 'destination_by_airport' THEN ' ' ELSE ',' END), 1) AS pos
  FROM l WHERE list <> ''
), items AS (
  SELECT line_id, dialect, key,
         CASE WHEN dialect = 'carrier_by_route' AND contains(key, '->') THEN split_part(key, '->', 1) ELSE key END AS origin,
         CASE WHEN dialect = 'carrier_by_route' AND contains(key, '->') THEN substr(key, strpos(key, '->') + 2) END AS dest,
         regexp_extract(item, '^(.*)_([^_]*)$', 1) AS member,
         CAST(regexp_extract(item, '^(.*)_([^_]*)$', 2) AS DOUBLE) AS score, pos
  FROM i WHERE item <> '' AND contains(item, '_') AND regexp_matches(regexp_extract(item, '^(.*)_([^_]*)$', 2), '^[+-]?[0-9]+(\.[0-9]+)?$')
), latest AS (
  SELECT dialect, key, member, score FROM items
  QUALIFY row_number() OVER (PARTITION BY dialect, key, member ORDER BY line_id DESC, pos DESC) = 1
), loaded AS (
  SELECT dialect, key, member, score,
         CAST(row_number() OVER (PARTITION BY dialect, key ORDER BY score, member COLLATE C) AS INTEGER) AS rank
  FROM latest
)
SELECT s.lookup_id, l.rank, l.member, l.score
FROM score_lookups s JOIN loaded l
  ON l.dialect = s.target
 AND l.key = CASE WHEN s.target = 'carrier_by_route' THEN s.origin || '->' || s.dest ELSE s.origin END
WHERE l.rank <= s.k
