, thr AS (SELECT sum(sg_cents) AS s, count(sg_cents) AS n FROM v1),
hard AS (SELECT DISTINCT attack_scenario_id FROM v1, thr WHERE sg_cents * thr.n < thr.s),
best AS (SELECT attack_scenario_id, max(fsg_cents) AS m FROM v1 GROUP BY attack_scenario_id)
SELECT o.attack_scenario_id, o.student_id, o.first_name, o.last_name, o.final_scenario_grade
FROM v1_out o JOIN v1 USING (attack_scenario_id, student_id)
JOIN best b ON b.attack_scenario_id = o.attack_scenario_id AND v1.fsg_cents = b.m
WHERE o.attack_scenario_id IN (SELECT attack_scenario_id FROM hard)
ORDER BY o.scenario_grade
