-- Last ceil(0.2 n) readings of each asset by (ts, reading_id) are test.
SELECT reading_id,
       CASE WHEN row_number() OVER (PARTITION BY asset_id ORDER BY ts, reading_id)
                 > count(*) OVER (PARTITION BY asset_id) - ceil(0.2 * count(*) OVER (PARTITION BY asset_id))
            THEN 'test' ELSE 'train' END AS split
FROM sensor_log
