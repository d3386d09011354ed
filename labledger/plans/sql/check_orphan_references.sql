SELECT DISTINCT * FROM (
  SELECT 'student_groups' AS table_name, id AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'instructor_id' AS column_name,
    instructor_id AS missing_id FROM student_groups WHERE instructor_id NOT IN (SELECT id FROM instructors WHERE id IS NOT NULL)
  UNION ALL SELECT 'attack_scenarios', id, NULL, 'instructor_id', instructor_id FROM attack_scenarios
    WHERE instructor_id NOT IN (SELECT id FROM instructors WHERE id IS NOT NULL)
  UNION ALL SELECT 'reservation_requests', id, NULL, 'instructor_id', instructor_id FROM reservation_requests
    WHERE instructor_id NOT IN (SELECT id FROM instructors WHERE id IS NOT NULL)
  UNION ALL SELECT 'students', id, NULL, 'group_id', group_id FROM students
    WHERE group_id NOT IN (SELECT id FROM student_groups WHERE id IS NOT NULL)
  UNION ALL SELECT 'exercises', id, NULL, 'group_id', group_id FROM exercises
    WHERE group_id NOT IN (SELECT id FROM student_groups WHERE id IS NOT NULL)
  UNION ALL SELECT 'attack_scenario_cves', id_attack_scenario, id_cve, 'id_attack_scenario', id_attack_scenario
    FROM attack_scenario_cves WHERE id_attack_scenario NOT IN (SELECT id FROM attack_scenarios WHERE id IS NOT NULL)
  UNION ALL SELECT 'exercises', id, NULL, 'attack_scenario_id', attack_scenario_id FROM exercises
    WHERE attack_scenario_id NOT IN (SELECT id FROM attack_scenarios WHERE id IS NOT NULL)
  UNION ALL SELECT 'attack_scenario_cves', id_attack_scenario, id_cve, 'id_cve', id_cve FROM attack_scenario_cves
    WHERE id_cve NOT IN (SELECT id FROM cves WHERE id IS NOT NULL)
  UNION ALL SELECT 'exercises', id, NULL, 'vm_id', vm_id FROM exercises WHERE vm_id NOT IN (SELECT id FROM vms WHERE id IS NOT NULL)
  UNION ALL SELECT 'reports', id, NULL, 'exercise_id', exercise_id FROM reports
    WHERE exercise_id NOT IN (SELECT id FROM exercises WHERE id IS NOT NULL)
  UNION ALL SELECT 'grades', id, NULL, 'exercise_id', exercise_id FROM grades
    WHERE exercise_id NOT IN (SELECT id FROM exercises WHERE id IS NOT NULL)
  UNION ALL SELECT 'bonus_requests', id, NULL, 'exercise_id', exercise_id FROM bonus_requests
    WHERE exercise_id NOT IN (SELECT id FROM exercises WHERE id IS NOT NULL)
  UNION ALL SELECT 'reports', id, NULL, 'submitted_by', submitted_by FROM reports
    WHERE submitted_by NOT IN (SELECT id FROM students WHERE id IS NOT NULL)
  UNION ALL SELECT 'bonus_requests', id, NULL, 'student_id', student_id FROM bonus_requests
    WHERE student_id NOT IN (SELECT id FROM students WHERE id IS NOT NULL)
  UNION ALL SELECT 'grades', id, NULL, 'report_id', report_id FROM grades
    WHERE report_id NOT IN (SELECT id FROM reports WHERE id IS NOT NULL))
