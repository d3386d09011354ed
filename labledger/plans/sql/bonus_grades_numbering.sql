SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS bonus_id, id AS request_id, student_id,
  exercise_id, CAST(bc / 100 AS DECIMAL(4,2)) AS bonus_grade
FROM bonus
