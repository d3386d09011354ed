SELECT e.attack_scenario_id, CAST(g.fc // 100 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS grade_rows
FROM grades_f g JOIN acc_exercises e ON e.id = g.exercise_id GROUP BY 1, 2
