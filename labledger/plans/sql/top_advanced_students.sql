SELECT attack_scenario_id, student_id, first_name, last_name, scenario_type, final_scenario_grade
FROM v1_out WHERE scenario_level = 'advanced'
ORDER BY final_scenario_grade DESC, student_id, attack_scenario_id LIMIT 5
