WITH families AS (
    SELECT log_day, aguserid, uafamily FROM bid_log JOIN agents ON bid_log.ua IS NOT DISTINCT FROM agents.ua
), first_dictionary AS (
    SELECT uafamily, row_number() OVER (ORDER BY count(*) DESC, uafamily) - 1 AS numua
    FROM families WHERE log_day = (SELECT min(log_day) FROM bid_log) GROUP BY uafamily
)
SELECT log_day, aguserid, [list_contains(numbers, slot)::DOUBLE FOR slot IN range(50)] AS uav, unplaced
FROM (
    SELECT log_day, aguserid, list(DISTINCT coalesce(numua, -1)) AS numbers,
           (count(DISTINCT uafamily) FILTER (coalesce(numua, 50) >= 50))::INT AS unplaced
    FROM families LEFT JOIN first_dictionary USING (uafamily) WHERE aguserid <> '' GROUP BY log_day, aguserid
)
