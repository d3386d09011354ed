SELECT DISTINCT * FROM (
  SELECT 'exercises' AS table_name, id AS row_id, 'end_after_start' AS rule_name FROM exercises WHERE NOT (end_time > start_time)
  UNION ALL SELECT 'reservation_requests', id, 'end_after_start' FROM reservation_requests WHERE NOT (end_time > start_time)
  UNION ALL SELECT 'bonus_requests', id, 'bonus_range' FROM bonus_requests WHERE NOT (bonus_grade BETWEEN -5 AND 5)
  UNION ALL SELECT 'grades', id, 'exercise_grade_range' FROM grades WHERE NOT (exercise_grade BETWEEN 0 AND 20)
  UNION ALL SELECT 'grades', id, 'report_grade_range' FROM grades WHERE NOT (report_grade BETWEEN 0 AND 20)
  UNION ALL SELECT 'reports', id, 'status_list' FROM reports WHERE status NOT IN ('submitted', 'under_review', 'graded'))
