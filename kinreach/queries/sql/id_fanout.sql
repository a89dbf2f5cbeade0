SELECT log_day, side, partners, count(*) AS ids,
       count(*) * partners / (SELECT count(*) FROM pairs WHERE pairs.log_day = sides.log_day) AS pair_share
FROM (
    SELECT log_day, 'agsid' AS side, count(*) AS partners FROM pairs GROUP BY log_day, agsid
    UNION ALL
    SELECT log_day, 'aguserid', count(*) FROM pairs GROUP BY log_day, aguserid
) sides
GROUP BY log_day, side, partners
