, hits AS (
  SELECT 'instructors' AS table_name, id AS row_id, unnest([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
    CASE WHEN last_name IS NULL THEN 'last_name' END]) AS column_name FROM instructors
  UNION ALL SELECT 'student_groups', id, unnest([CASE WHEN id IS NULL THEN 'id' END]) FROM student_groups
  UNION ALL SELECT 'students', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
    CASE WHEN date_birth IS NULL THEN 'date_birth' END]) FROM students
  UNION ALL SELECT 'attack_scenarios', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN level IS NULL THEN 'level' END, CASE WHEN type IS NULL THEN 'type' END,
    CASE WHEN description IS NULL THEN 'description' END, CASE WHEN needed_time IS NULL THEN 'needed_time' END,
    CASE WHEN instructor_id IS NULL THEN 'instructor_id' END]) FROM attack_scenarios
  UNION ALL SELECT 'cves', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN reference IS NULL THEN 'reference' END, CASE WHEN name IS NULL THEN 'name' END]) FROM cves
  UNION ALL SELECT 'attack_scenario_cves', id_attack_scenario, unnest([
    CASE WHEN id_attack_scenario IS NULL THEN 'id_attack_scenario' END,
    CASE WHEN id_cve IS NULL THEN 'id_cve' END]) FROM attack_scenario_cves
  UNION ALL SELECT 'vms', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN ip IS NULL THEN 'ip' END]) FROM vms
  UNION ALL SELECT 'exercises', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN attack_scenario_id IS NULL THEN 'attack_scenario_id' END,
    CASE WHEN start_time IS NULL THEN 'start_time' END, CASE WHEN end_time IS NULL THEN 'end_time' END]) FROM exercises
  UNION ALL SELECT 'reports', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN exercise_id IS NULL THEN 'exercise_id' END, CASE WHEN submitted_by IS NULL THEN 'submitted_by' END,
    CASE WHEN content IS NULL THEN 'content' END, CASE WHEN submitted_at IS NULL THEN 'submitted_at' END,
    CASE WHEN status IS NULL THEN 'status' END]) FROM reports
  UNION ALL SELECT 'grades', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN exercise_id IS NULL THEN 'exercise_id' END, CASE WHEN exercise_grade IS NULL THEN 'exercise_grade' END,
    CASE WHEN report_id IS NULL THEN 'report_id' END]) FROM grades
  UNION ALL SELECT 'bonus_requests', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN student_id IS NULL THEN 'student_id' END, CASE WHEN exercise_id IS NULL THEN 'exercise_id' END,
    CASE WHEN bonus_grade IS NULL THEN 'bonus_grade' END, CASE WHEN requested_at IS NULL THEN 'requested_at' END])
    FROM bonus_requests
  UNION ALL SELECT 'reservation_requests', id, unnest([CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN start_time IS NULL THEN 'start_time' END, CASE WHEN end_time IS NULL THEN 'end_time' END,
    CASE WHEN requested_at IS NULL THEN 'requested_at' END]) FROM reservation_requests)
SELECT DISTINCT table_name, row_id, column_name FROM hits WHERE column_name IS NOT NULL
