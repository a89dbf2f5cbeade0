SELECT bid_time::DATE AS bid_date, aguserid, count(*) AS bidcount, count(DISTINCT bid_hour) AS hourcount,
       count(DISTINCT [site]) AS sitecount, max(time) AS last_time
FROM web_bids GROUP BY ALL
