SELECT cid, run_day, uid, body,
       [item[3:] FOR item IN items IF starts_with(item, 'C:')][1] AS tag_cid,
       [item[3:] FOR item IN items IF starts_with(item, 'V:')][1] AS version,
       [item[3:] FOR item IN items IF starts_with(item, 'T:')][1] AS stamp
FROM (
    SELECT *, CASE WHEN length(tag) >= 2 THEN substring(tag, 2, length(tag) - 2) END AS body,
           CASE WHEN starts_with(tag, '{') AND ends_with(tag, '}') THEN string_split(body, '!') END AS items
    FROM tag_entries
)
