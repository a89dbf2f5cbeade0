SELECT cid, run_day,
       count(*) FILTER (is_tagged) AS tagged, count(*) FILTER (NOT is_tagged) AS untagged,
       count(first_day) FILTER (is_tagged) AS tagged_converted,
       count(first_day) FILTER (NOT is_tagged) AS untagged_converted,
       (tagged_converted / nullif(tagged, 0)) / (nullif(untagged_converted, 0) / untagged) AS lift
FROM tag_files LEFT JOIN (
    SELECT cid, run_day, first_day, member IS NOT NULL AS is_tagged
    FROM (FROM tag_files, (SELECT DISTINCT agsid FROM pairs WHERE agsid <> ''))
    LEFT JOIN converter_rows USING (cid, agsid)
    LEFT JOIN (SELECT cid, run_day, uid AS agsid, true AS member FROM members) USING (cid, run_day, agsid)
    WHERE first_day IS NULL OR first_day > run_day
) USING (cid, run_day)
GROUP BY cid, run_day
