WITH lines AS (
    SELECT 'idmap_lines' AS source, log_day AS folder_day, line, chr(9) AS separator FROM idmap_lines
    UNION ALL SELECT 'match_lines', log_day, line, chr(9) FROM match_lines
    UNION ALL SELECT 'tag_lines', run_day, line, ',' FROM tag_lines
), counted AS (
    SELECT source, folder_day, count(*) OVER (PARTITION BY source, folder_day) AS day_lines,
           if(rtrim(line, separator) = '', 0, len(string_split(rtrim(line, separator), separator)))::INT AS field_count
    FROM lines
)
SELECT source, folder_day, field_count, count(*) AS bad_lines, count(*) / any_value(day_lines) AS share
FROM counted
WHERE CASE source WHEN 'idmap_lines' THEN field_count < 2 WHEN 'match_lines' THEN field_count < 25 ELSE field_count <> 2 END
GROUP BY source, folder_day, field_count
