WITH commands AS (
    SELECT *, [
        if(sleep_hours IS NOT NULL, 'sleep_hours', NULL),
        if(energy_level IS NOT NULL, 'energy_level', NULL),
        if(mood_score IS NOT NULL, 'mood_score', NULL),
        if(exercise_minutes IS NOT NULL, 'exercise_minutes', NULL),
        if(interruptions IS NOT NULL, 'interruptions', NULL),
        if(productivity_score IS NOT NULL, 'productivity_score', NULL),
        if(journal IS NOT NULL, 'journal', NULL)
    ] AS given, coalesce(clear_fields, []) AS cleared
    FROM day_commands
),
tested AS (
    SELECT command_id, user_id, unnest(
        [if(@target_date(log_date) IS NULL OR verb = 'delete' AND coalesce(log_date, '') = '',
            'bad_date', NULL)]
        || if(verb = 'record', [
            if(@target_date(log_date) > issued_at::DATE, 'future_date', NULL),
            if(sleep_hours NOT BETWEEN 0 AND 24, 'bad_sleep_hours', NULL),
            if(energy_level NOT BETWEEN 1 AND 10 OR energy_level <> floor(energy_level),
                'bad_energy_level', NULL),
            if(mood_score NOT BETWEEN 1 AND 10 OR mood_score <> floor(mood_score),
                'bad_mood_score', NULL),
            if(exercise_minutes NOT BETWEEN 0 AND 1440, 'bad_exercise_minutes', NULL),
            if(interruptions NOT BETWEEN 0 AND 500 OR interruptions <> floor(interruptions),
                'bad_interruptions', NULL),
            if(productivity_score NOT BETWEEN 0 AND 100, 'bad_productivity_score', NULL),
            if(length(@trimmed(journal)) > 20000, 'long_journal', NULL),
            if(len([
                field FOR field IN cleared
                IF field IS NULL OR field NOT IN ('sleep_hours', 'energy_level', 'mood_score',
                    'exercise_minutes', 'interruptions', 'productivity_score', 'journal')
            ]) > 0, 'unknown_clear_field', NULL),
            if(list_has_any(given, cleared), 'set_and_cleared', NULL),
            if(list_count(given) = 0 AND len(cleared) = 0, 'nothing_to_update', NULL)
        ], [])
        || if(verb = 'photo_add', [
            if(regexp_full_match(@folded(photo.file_name),
                '(?s).+\.(jpg|jpeg|png|gif|webp|heic|bmp)'), NULL, 'bad_photo_type'),
            if(photo.size_bytes BETWEEN 0 AND 26214400, NULL, 'bad_photo_size'),
            if(length(@trimmed(photo.caption)) > 300, 'long_caption', NULL)
        ], [])
    ) AS rule_name
    FROM commands
)
SELECT DISTINCT * FROM tested WHERE rule_name IS NOT NULL
