SELECT scenario_level, position, attack_scenario_id, student_id, final_scenario_grade FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scenario_level
    ORDER BY final_scenario_grade DESC, student_id, attack_scenario_id) AS BIGINT) AS position
  FROM v1_out) WHERE position <= 5
