SELECT cid, log_day, feature, profile[block] AS value, count(*) AS users, count(*) FILTER (is_member) AS members,
       (members / sum(members) OVER one_feature) / (count(*) / sum(count(*)) OVER one_feature) AS emphasis
FROM (
    SELECT cid, log_day, agsid,
           row_number() OVER (PARTITION BY cid, log_day ORDER BY rounded, agsid) <= audience_size AS is_member
    FROM scores JOIN campaigns USING (cid)
) JOIN profiled_users USING (log_day, agsid), feature_order
GROUP BY cid, log_day, feature, profile[block]
WINDOW one_feature AS (PARTITION BY cid, log_day, feature)
