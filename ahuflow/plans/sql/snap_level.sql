-- Control value rounded to its integer level, halves to even; NULL or NaN gives NULL.
SELECT control_id,
       CASE WHEN cdu IS NULL OR CAST(cdu AS VARCHAR) IN ('nan', '-nan') THEN NULL
            ELSE CAST(round_even(cdu, 0) AS INTEGER) END AS level
FROM control_log
