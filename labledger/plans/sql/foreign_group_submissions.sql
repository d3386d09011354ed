, subs AS (
  SELECT 'report' AS source, id AS row_id, submitted_by AS student_id, exercise_id FROM acc_reports
  UNION ALL
  SELECT DISTINCT 'bonus_request', id, student_id, exercise_id FROM bonus_requests)
SELECT x.source, x.row_id, x.student_id, x.exercise_id, s.group_id AS student_group_id,
  e.group_id AS exercise_group_id
FROM subs x JOIN acc_students s ON s.id = x.student_id JOIN acc_exercises e ON e.id = x.exercise_id
WHERE s.group_id IS NULL OR e.group_id IS NULL OR s.group_id <> e.group_id
