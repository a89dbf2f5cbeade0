WITH marks AS (
    SELECT * FROM (
        SELECT log_day, agsid,
               unnest(['sitenum' || sitenum, 'bidnum' || bidnum, 'bidhourrate' || bidhourrate,
                       'sitehourrate' || sitehourrate, 'ipnum' || ipnum, 'bidiprate' || bidiprate,
                       'siteiprate' || siteiprate, 'hournum' || hournum, 'uanum' || uanum]) AS indicator
        FROM users
    ) WHERE indicator IS NOT NULL
    UNION
    SELECT log_day, agsid, 'family' || uafamily FROM user_bids JOIN agents ON user_bids.ua IS NOT DISTINCT FROM agents.ua
), labelled AS (
    SELECT cid, log_day, agsid, (conversions IS NOT NULL)::INT AS label
    FROM (FROM campaigns, users) LEFT JOIN converter_rows USING (cid, agsid)
), classes AS (
    SELECT cid, label, count(*) AS cases, (count(*) + 1) / (SELECT count(*) + 2 FROM users) AS prior
    FROM labelled GROUP BY cid, label QUALIFY count(*) OVER (PARTITION BY cid) = 2
), chances AS (
    SELECT cid, label, prior, indicator, (coalesce(having_it, 0) + 1) / (cases + 2) AS theta,
           product(1 - theta) OVER (PARTITION BY cid, label) AS all_absent
    FROM (FROM classes, (SELECT DISTINCT indicator FROM marks))
    LEFT JOIN (
        SELECT cid, label, indicator, count(*) AS having_it FROM labelled JOIN marks USING (log_day, agsid) GROUP BY ALL
    ) USING (cid, label, indicator)
), joint AS (
    SELECT cid, log_day, agsid, label, any_value(prior * all_absent) * product(theta / (1 - theta)) AS likelihood
    FROM marks JOIN chances USING (indicator) GROUP BY ALL
)
SELECT cid, log_day, agsid, sum(likelihood) FILTER (label = 0) / sum(likelihood) AS p0 FROM joint GROUP BY ALL
