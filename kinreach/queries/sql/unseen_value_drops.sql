WITH seen AS (
    SELECT cid, list(feature || '=' || value) AS known
    FROM encoders JOIN current_tables USING (cid, run_day) WHERE kind = 'stored' GROUP BY cid
), gaps AS (
    SELECT cid, log_day, agsid, list(feature) FILTER (NOT list_contains(known, feature || '=' || profile[block])) AS unseen
    FROM seen, profiled_users, feature_order GROUP BY cid, log_day, agsid
)
SELECT cid, log_day, count(*) AS users, count(unseen) AS dropped,
       count(*) FILTER (list_contains(unseen, 'hourcount')) AS unseen_hourcount,
       count(*) FILTER (list_contains(unseen, 'sitenum')) AS unseen_sitenum,
       count(*) FILTER (list_contains(unseen, 'bidnum')) AS unseen_bidnum,
       count(*) FILTER (list_contains(unseen, 'bidhourrate')) AS unseen_bidhourrate,
       count(*) FILTER (list_contains(unseen, 'sitehourrate')) AS unseen_sitehourrate
FROM gaps GROUP BY cid, log_day
