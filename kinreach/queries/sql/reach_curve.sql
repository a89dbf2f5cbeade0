SELECT cid, log_day, (row_number() OVER best_first)::INT AS level, rounded AS p0,
       count(*) AS users, count(first_day) AS converters,
       (sum(count(*)) OVER best_first)::BIGINT AS reach,
       (sum(count(first_day)) OVER best_first)::BIGINT AS converters_reached
FROM scores GROUP BY cid, log_day, rounded
WINDOW best_first AS (PARTITION BY cid, log_day ORDER BY rounded)
