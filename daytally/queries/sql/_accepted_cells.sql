-- The cells of the files that validation accepts.
SELECT *
FROM @_cells
WHERE user_id IN (SELECT user_id FROM @dataset_validate WHERE status IN ('ok', 'warnings'))
