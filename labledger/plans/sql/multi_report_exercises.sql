SELECT * FROM (
  SELECT e.id AS exercise_id,
    CAST((SELECT count(*) FROM acc_reports r WHERE r.exercise_id = e.id) AS BIGINT) AS reports,
    CAST((SELECT count(*) FROM acc_grades g WHERE g.exercise_id = e.id) AS BIGINT) AS grades
  FROM acc_exercises e) WHERE reports > 1 OR grades > 1
