SELECT tenant, log_day, count(*) AS total,
       count(*) FILTER (app IS NOT false) AS not_web,
       count(*) FILTER (NOT app AND aguserid IS NULL) AS null_id,
       count(*) FILTER (NOT app AND aguserid = '') AS empty_id,
       count(*) FILTER (NOT app AND aguserid <> '' AND bid_time IS NULL) AS bad_time,
       count(*) FILTER (NOT app AND aguserid <> '' AND bid_time IS NOT NULL) AS web_bids,
       count(*) FILTER (NOT app AND bid_time IS NOT NULL AND aguserid || site || ip || browser IS NOT NULL) AS training_bids
FROM all_bids GROUP BY tenant, log_day
