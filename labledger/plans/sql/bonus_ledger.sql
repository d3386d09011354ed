SELECT b.student_id, CAST(count(*) AS BIGINT) AS bonuses,
  CAST(sum(b.bc) / 100 AS DECIMAL(12,2)) AS bonus_sum,
  CAST(count(DISTINCT b.exercise_id) AS BIGINT) AS exercises,
  CAST(count(*) FILTER (WHERE s.group_id IS NOT NULL AND s.group_id = e.group_id) AS BIGINT) AS own_group
FROM bonus b LEFT JOIN acc_students s ON s.id = b.student_id LEFT JOIN acc_exercises e ON e.id = b.exercise_id
GROUP BY b.student_id
