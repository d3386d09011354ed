SELECT group_id, CAST(count(DISTINCT attack_scenario_id) AS BIGINT) AS scenarios_attempted,
  CAST((SELECT count(*) FROM acc_attack_scenarios) AS BIGINT) AS scenarios_total,
  count(DISTINCT attack_scenario_id) = (SELECT count(*) FROM acc_attack_scenarios) AS complete
FROM acc_exercises WHERE group_id IS NOT NULL GROUP BY group_id
