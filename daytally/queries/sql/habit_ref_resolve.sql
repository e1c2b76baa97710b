WITH commands AS (
    SELECT DISTINCT command_id, user_id, habit_id, @trimmed(habit_ref) AS typed_name
    FROM habit_commands
    WHERE verb <> 'add'
),
matches AS (
    SELECT command_id, min(by_id.habit_id) AS id_match,
        min(by_name.habit_id) AS name_match, count(by_name.habit_id) AS name_matches
    FROM commands c
    LEFT JOIN habits by_id ON by_id.user_id = c.user_id AND by_id.habit_id = c.habit_id
    LEFT JOIN habits by_name
        ON by_name.user_id = c.user_id AND @folded(by_name.habit_name) = @folded(typed_name)
    GROUP BY ALL
)
SELECT command_id,
    CASE WHEN id_match IS NOT NULL THEN 'id' WHEN name_matches > 0 THEN 'name' ELSE 'none' END
        AS matched_by,
    coalesce(id_match, name_match) AS habit_id,
    if(id_match IS NOT NULL, 1, name_matches) AS match_count
FROM matches
