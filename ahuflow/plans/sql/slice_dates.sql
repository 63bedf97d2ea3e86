-- Control rows from 2021-07-30 00:00 up to the end of 2021-09-17.
SELECT control_id, ts FROM control_log
WHERE ts >= TIMESTAMP '2021-07-30 00:00:00' AND ts < TIMESTAMP '2021-09-18 00:00:00'
