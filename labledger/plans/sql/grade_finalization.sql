SELECT id, exercise_id, exercise_grade, report_id, report_grade,
  CAST(sign(x) * ((abs(x) + 5) // 10) / 100 AS DECIMAL(4,2)) AS final_grade
FROM (SELECT DISTINCT id, exercise_id, exercise_grade, report_id, report_grade,
        4 * CAST(round(report_grade * 100) AS BIGINT) + 6 * CAST(round(exercise_grade * 100) AS BIGINT) AS x
      FROM grades)
