-- The stored range table as it is.
SELECT scaler_name, position, column_name, min_value, max_value FROM scaler_ranges
