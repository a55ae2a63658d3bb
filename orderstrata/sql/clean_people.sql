-- People without exact copies, missing ages filled with the half-even rounded mean.
WITH d AS (SELECT DISTINCT id, name, age FROM people),
     m AS (SELECT coalesce(CAST(round_even(avg(age), 0) AS INTEGER), 0) AS mean_age FROM d)
SELECT id, name, CAST(coalesce(age, mean_age) AS INTEGER) AS age,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS processed_time
FROM d, m
