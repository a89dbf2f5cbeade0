WITH cells AS (
    SELECT cid, feature, value, conversions IS NOT NULL AS label, count(*) AS cases
    FROM (
        SELECT cid, agsid,
               unnest(['hourcount', 'sitenum', 'bidnum', 'bidhourrate', 'sitehourrate',
                       'ipnum', 'bidiprate', 'siteiprate', 'hournum', 'uanum']) AS feature,
               unnest([hourcount, sitenum, bidnum, bidhourrate, sitehourrate,
                       ipnum, bidiprate, siteiprate, hournum, uanum]) AS value
        FROM campaigns, users
    ) LEFT JOIN converter_rows USING (cid, agsid)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(joint) OVER (PARTITION BY cid, feature, value) AS of_value,
              sum(joint) OVER (PARTITION BY cid, feature, label) AS of_label
    FROM (SELECT *, cases / (SELECT count(*) FROM users) AS joint FROM cells)
)
SELECT cid, feature, count(DISTINCT [value])::INT AS categories,
       round(sum(joint * ln(joint / (of_value * of_label))), 12) AS information
FROM shares GROUP BY cid, feature HAVING count(DISTINCT label) = 2
