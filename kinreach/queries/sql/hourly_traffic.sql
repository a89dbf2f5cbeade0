SELECT tenant, left(time, 13) AS bid_hour, count(*) AS bids, count(DISTINCT aguserid) AS ids,
       count(*) FILTER (site IS NULL OR ip IS NULL OR browser IS NULL) AS incomplete,
       count(*) FILTER (folder_time > bid_time) AS late
FROM web_bids GROUP BY tenant, left(time, 13)
