SELECT e.attack_scenario_id, j.outcome, CAST(count(DISTINCT j.id) AS BIGINT) AS requests
FROM judged j LEFT JOIN acc_exercises e ON e.id = j.exercise_id
GROUP BY e.attack_scenario_id, j.outcome
