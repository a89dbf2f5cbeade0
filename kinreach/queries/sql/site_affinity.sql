WITH visits AS (
    SELECT cid, agsid, site, conversions IS NOT NULL AS converter
    FROM (FROM campaigns, user_sites) LEFT JOIN converter_rows USING (cid, agsid)
), totals AS (
    SELECT cid, count(DISTINCT agsid) FILTER (converter) AS k, count(DISTINCT agsid) FILTER (NOT converter) AS n
    FROM visits GROUP BY cid
)
SELECT cid, site, count(*) FILTER (converter) AS converters, count(*) FILTER (NOT converter) AS "others",
       ((converters + 1) / (k + 2)) / (("others" + 1) / (n + 2)) AS affinity
FROM visits JOIN totals USING (cid) GROUP BY cid, site, k, n HAVING converters > 0
