-- Source rows of both simulator outputs appended: run rows and valid decoded state records.
SELECT 'rows' AS origin, run_id, step, oat, oah, cdu1, cdu2, cdu3, cdu4, fan, sat FROM run_rows
UNION ALL
SELECT 'states', run_id, seq, v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8]
FROM (SELECT run_id, seq, state_values AS v FROM run_states WHERE stop_flag = 0 AND len(state_values) = 8)
