-- Each reading's logger time rounded to the nearest minute, ties to the even minute.
SELECT reading_id, minute FROM {{sensor_minutes}}
