-- uses: rated_months
WITH centred AS (
  SELECT *, list_size / 1000 AS e, sum(e * rate_per_1000) OVER peers / sum(e) OVER peers AS m
  FROM rated_months
  WHERE rate_per_1000 >= 0
  WINDOW peers AS (PARTITION BY month)
), spread AS (
  SELECT *, sum(e * pow(rate_per_1000 - m, 2)) OVER peers / sum(e) OVER peers AS s,
         greatest(0, s - m / avg(e) OVER peers) AS v
  FROM centred
  WINDOW peers AS (PARTITION BY month)
)
SELECT practice_code, month, rate_per_1000, if(v = 0, 0, v / (v + m / e)) AS weight,
       m + weight * (rate_per_1000 - m) AS shrunken_rate
FROM spread
