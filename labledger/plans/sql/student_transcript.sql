SELECT s.id AS student_id, e.id AS exercise_id, e.attack_scenario_id,
  CAST((SELECT count(*) FROM grades_f g WHERE g.exercise_id = e.id) AS BIGINT) AS grade_rows,
  CAST((SELECT (2 * sum(fc) + count(fc)) // (2 * count(fc)) FROM grades_f g WHERE g.exercise_id = e.id AND fc IS NOT NULL) / 100
       AS DECIMAL(4,2)) AS mean_final,
  CAST(coalesce((SELECT sum(bc) FROM bonus b WHERE b.student_id = s.id AND b.exercise_id = e.id), 0) / 100
       AS DECIMAL(12,2)) AS bonus_total,
  EXISTS (SELECT 1 FROM acc_reports r WHERE r.submitted_by = s.id AND r.exercise_id = e.id) AS report_submitted
FROM acc_students s JOIN acc_exercises e ON e.group_id = s.group_id
