SELECT id, student_id, exercise_id, outcome,
  CASE WHEN outcome = 'accepted' THEN CAST(bonus_grade + 1 AS DECIMAL(4,2)) END AS stored_bonus
FROM judged
