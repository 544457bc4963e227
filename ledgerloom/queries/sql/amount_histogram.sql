WITH extent AS (
    SELECT min(amount) - CASE WHEN min(amount) = max(amount) THEN 0.5 ELSE 0 END AS lo,
           max(amount) + CASE WHEN min(amount) = max(amount) THEN 0.5 ELSE 0 END AS hi
    FROM kept_transactions
    HAVING count(amount) > 0
), bins AS (
    SELECT bin::INT AS bin,
           lo + (bin - 1) * ((hi - lo) / 50) AS lower,
           CASE WHEN bin = 50 THEN hi ELSE lo + bin * ((hi - lo) / 50) END AS upper
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM extent)
)
SELECT bin, lower, upper, count(amount) AS n
FROM bins LEFT JOIN kept_transactions ON amount >= lower AND (amount < upper OR bin = 50)
GROUP BY ALL
