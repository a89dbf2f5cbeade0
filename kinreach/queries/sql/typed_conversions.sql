SELECT * EXCLUDE (folder_hour), 1 AS label FROM conversion_rows
