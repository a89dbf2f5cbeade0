SELECT cid, log_day, agsid, aguserid, (conversions IS NOT NULL)::INT AS label, coalesce(conversions, 0) AS conversions
FROM (FROM campaigns, pairs) LEFT JOIN converter_rows USING (cid, agsid)
