SELECT cid, log_day, log_hour, count(DISTINCT agsid) AS seen, count(DISTINCT agsid) FILTER (is_first) AS first_seen,
       (sum(first_seen) OVER (PARTITION BY cid ORDER BY log_day, log_hour))::BIGINT AS reached
FROM (
    SELECT *, folder_time = min(folder_time) OVER (PARTITION BY cid, agsid) AS is_first
    FROM user_bids JOIN latest_members USING (agsid)
)
GROUP BY cid, log_day, log_hour
