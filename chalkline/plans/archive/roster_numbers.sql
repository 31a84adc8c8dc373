SELECT
    roster_id,
    CASE WHEN regexp_full_match(height, '[0-9]-[0-9]{1,2}') THEN 12 * height[1]::INT + height[3:]::INT END
        AS height_inches,
    CASE WHEN experience = 'R' THEN 0 WHEN regexp_full_match(experience, '[0-9]{1,2}') THEN experience::INT END
        AS years_played,
    age - years_played AS entry_age
FROM rosters
