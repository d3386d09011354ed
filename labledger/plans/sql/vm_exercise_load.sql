SELECT v.id AS vm_id, v.ip, CAST(count(e.id) AS BIGINT) AS exercises,
  CAST(count(DISTINCT e.group_id) AS BIGINT) AS groups,
  CAST(count(DISTINCT e.attack_scenario_id) AS BIGINT) AS scenarios
FROM acc_vms v LEFT JOIN acc_exercises e ON e.vm_id = v.id GROUP BY v.id, v.ip
