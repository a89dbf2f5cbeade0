SELECT cid, agsid, conversion_hour, count(*) AS bidcount, count(DISTINCT bid_hour) AS hourcount,
       count(DISTINCT [site]) AS sitecount, max(time) AS last_time
FROM (
    SELECT DISTINCT cid, agsid, folder_hour AS conversion_hour, log_day + to_hours(log_hour) AS hour_start
    FROM conversion_rows WHERE agsid <> ''
) JOIN user_bids USING (agsid)
WHERE bid_time >= hour_start - INTERVAL 24 HOUR AND bid_time < hour_start
GROUP BY cid, agsid, conversion_hour
