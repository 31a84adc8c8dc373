SELECT sheet_id, game_id
FROM $validate_picks JOIN $current_results USING (game_id)
WHERE (picked_side = 'home' AND home_points > away_points) OR (picked_side = 'away' AND away_points > home_points)
