SELECT * FROM (
  SELECT 'instructors' AS table_name, (SELECT count(*) FROM instructors) AS rows_read,
    (SELECT count(*) FROM v_instructors) AS rows_kept,
    (SELECT count(DISTINCT id) FROM v_instructors WHERE versions > 1) AS conflicting_keys
  UNION ALL SELECT 'student_groups', (SELECT count(*) FROM student_groups), (SELECT count(*) FROM v_student_groups),
    (SELECT count(DISTINCT id) FROM v_student_groups WHERE versions > 1)
  UNION ALL SELECT 'students', (SELECT count(*) FROM students), (SELECT count(*) FROM v_students),
    (SELECT count(DISTINCT id) FROM v_students WHERE versions > 1)
  UNION ALL SELECT 'attack_scenarios', (SELECT count(*) FROM attack_scenarios), (SELECT count(*) FROM v_attack_scenarios),
    (SELECT count(DISTINCT id) FROM v_attack_scenarios WHERE versions > 1)
  UNION ALL SELECT 'cves', (SELECT count(*) FROM cves), (SELECT count(*) FROM v_cves),
    (SELECT count(DISTINCT id) FROM v_cves WHERE versions > 1)
  UNION ALL SELECT 'attack_scenario_cves', (SELECT count(*) FROM attack_scenario_cves),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM attack_scenario_cves)), 0
  UNION ALL SELECT 'vms', (SELECT count(*) FROM vms), (SELECT count(*) FROM v_vms),
    (SELECT count(DISTINCT id) FROM v_vms WHERE versions > 1)
  UNION ALL SELECT 'exercises', (SELECT count(*) FROM exercises), (SELECT count(*) FROM v_exercises),
    (SELECT count(DISTINCT id) FROM v_exercises WHERE versions > 1)
  UNION ALL SELECT 'reports', (SELECT count(*) FROM reports), (SELECT count(*) FROM v_reports),
    (SELECT count(DISTINCT id) FROM v_reports WHERE versions > 1)
  UNION ALL SELECT 'grades', (SELECT count(*) FROM grades), (SELECT count(*) FROM v_grades),
    (SELECT count(DISTINCT id) FROM v_grades WHERE versions > 1)
  UNION ALL SELECT 'bonus_requests', (SELECT count(*) FROM bonus_requests),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM bonus_requests)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM bonus_requests) GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'reservation_requests', (SELECT count(*) FROM reservation_requests),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM reservation_requests)),
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM reservation_requests) GROUP BY id HAVING count(*) > 1)))
