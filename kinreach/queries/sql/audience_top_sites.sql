SELECT cid, (row_number() OVER (PARTITION BY cid ORDER BY count(DISTINCT agsid) DESC, site))::INT AS place, site,
       count(DISTINCT agsid) AS users, count(DISTINCT bid) AS bids
FROM (SELECT *, row_number() OVER () AS bid FROM web_bids WHERE site <> '')
JOIN pairs USING (log_day, aguserid) JOIN latest_members USING (agsid)
GROUP BY cid, site
QUALIFY place <= 20
