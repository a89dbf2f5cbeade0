SELECT tenant, log_day, count(*) AS bids, count(DISTINCT aguserid) AS ids,
       count(partners) AS matched_bids,
       count(DISTINCT aguserid) FILTER (partners > 0) AS matched_ids,
       coalesce(sum(partners), 0)::BIGINT AS joined_rows,
       count(partners) / count(*) AS match_rate
FROM web_bids LEFT JOIN (SELECT log_day, aguserid, count(*) AS partners FROM pairs GROUP BY ALL) USING (log_day, aguserid)
GROUP BY tenant, log_day
