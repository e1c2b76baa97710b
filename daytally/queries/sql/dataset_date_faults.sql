WITH dated AS (
    SELECT line_id, user_id, log_date AS date_text, @date(log_date) AS parsed_date,
        min(line_id) OVER (PARTITION BY user_id, parsed_date) AS first_line
    FROM daily_imports
)
SELECT line_id, user_id, date_text,
    CASE
        WHEN parsed_date IS NOT NULL THEN 'duplicate'
        WHEN @trimmed(date_text) <> '' THEN 'invalid'
        ELSE 'missing'
    END AS fault,
    parsed_date,
    CASE WHEN parsed_date IS NOT NULL THEN first_line END AS first_line_id
FROM dated
WHERE parsed_date IS NULL OR line_id > first_line
