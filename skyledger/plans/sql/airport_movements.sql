-- One row per end of every operated flight.
SELECT origin AS airport, 'departure' AS role FROM ontime WHERE coalesce(cancelled <> 1, true)
UNION ALL
SELECT dest AS airport, 'arrival' AS role FROM ontime WHERE coalesce(cancelled <> 1, true)
