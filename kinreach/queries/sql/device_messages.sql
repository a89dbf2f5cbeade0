SELECT 'topic_tagdata' AS topic,
       concat('100', chr(9), chr(9), uid, chr(9), replace(tag, ',', '!'), '|~|2024-03-02 06:30:00') AS value
FROM device_tags WHERE uid IS NOT NULL AND tag IS NOT NULL
