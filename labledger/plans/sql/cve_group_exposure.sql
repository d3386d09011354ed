SELECT c.id AS cve_id, c.reference,
  (SELECT count(*) FROM acc_exercises x WHERE list_contains(p.scenarios, x.attack_scenario_id)) AS exercises,
  (SELECT count(DISTINCT x.group_id) FROM acc_exercises x WHERE list_contains(p.scenarios, x.attack_scenario_id)) AS groups
FROM acc_cves c
JOIN (SELECT id_cve, list(DISTINCT id_attack_scenario) AS scenarios FROM acc_attack_scenario_cves GROUP BY id_cve) p ON p.id_cve = c.id
WHERE EXISTS (SELECT 1 FROM acc_exercises x WHERE list_contains(p.scenarios, x.attack_scenario_id))
