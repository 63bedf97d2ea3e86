-- Simulator fan coding 0/1 turned into the field coding 0/2.
SELECT row_id, 2 * fan AS fan FROM run_rows
