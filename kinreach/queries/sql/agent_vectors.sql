SELECT aguserid, [list_contains(numbers, slot)::DOUBLE FOR slot IN range(50)] AS uav
FROM (
    SELECT aguserid, list(DISTINCT numua) AS numbers
    FROM bid_log JOIN agents ON bid_log.ua IS NOT DISTINCT FROM agents.ua JOIN agent_dictionary USING (uafamily)
    WHERE aguserid <> '' GROUP BY aguserid
)
