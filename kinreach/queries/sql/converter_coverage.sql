SELECT cid, log_day, coalesce(sum(conversions), 0)::BIGINT AS conversions, count(agsid) AS converters,
       count(is_mapped) AS mapped, count(bidcount) AS active
FROM (SELECT DISTINCT cid, log_day FROM campaigns, idmap_lines)
LEFT JOIN converter_rows USING (cid)
LEFT JOIN (SELECT DISTINCT log_day, agsid, true AS is_mapped FROM pairs) USING (log_day, agsid)
LEFT JOIN training_users USING (log_day, agsid)
GROUP BY cid, log_day
