SELECT cid, run_day, 'topic_tagdata' AS topic, message AS value FROM tag_entries
