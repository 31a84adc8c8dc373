SELECT league_id, pos, count(*) AS players, count(fantasy_points) AS scored FROM $reconcile_roster GROUP BY ALL
