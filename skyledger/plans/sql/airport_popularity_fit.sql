-- Power law and log-normal, fitted to all airports' movements by greatest likelihood.
WITH x AS (
  SELECT count(*) AS movements FROM (
    SELECT origin AS airport FROM ontime WHERE cancelled IS DISTINCT FROM 1
    UNION ALL SELECT dest FROM ontime WHERE cancelled IS DISTINCT FROM 1) GROUP BY airport),
p AS (SELECT *, 1 + n / nullif(spread, 0) AS a FROM (
  SELECT count(*) AS n, min(movements) AS m, sum(ln(movements / (SELECT min(movements) FROM x))) AS spread,
         avg(ln(movements)) AS mu, stddev_pop(ln(movements)) AS sd FROM x)),
models AS (
  SELECT 'power_law' AS model, n, a AS exponent, NULL::DOUBLE AS log_mean, NULL::DOUBLE AS log_stddev,
         (SELECT sum(ln((a - 1) / m) - a * ln(movements / m)) FROM x) AS log_likelihood FROM p
  UNION ALL
  SELECT 'log_normal', n, NULL, mu, sd,
         (SELECT sum(-((ln(movements) - mu) ** 2) / (2 * sd * sd) - ln(movements) - ln(sd) - ln(2 * pi()) / 2) FROM x) FROM p)
SELECT model, CAST(rank() OVER (ORDER BY log_likelihood DESC) AS INTEGER) AS rank, n AS airports, exponent, log_mean,
       log_stddev, log_likelihood
FROM models
