SELECT tenant, log_day, count(*) AS total,
       count(*) FILTER (delay IS NULL) AS unreadable,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay = 0) AS on_time,
       count(*) FILTER (delay > 0) AS late,
       max(delay) AS max_delay,
       count(*) FILTER (arrival > 1) AS repeats
FROM (
    SELECT *, date_diff('hour', date_trunc('hour', bid_time), folder_time) AS delay,
           row_number() OVER (PARTITION BY aguserid, site, time, ip, browser, ua, app, tenant ORDER BY folder_time) AS arrival
    FROM all_bids
)
GROUP BY tenant, log_day
