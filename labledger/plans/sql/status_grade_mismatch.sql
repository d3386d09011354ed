SELECT * FROM (
  SELECT r.id AS report_id, r.status, CAST(count(g.id) AS BIGINT) AS grade_rows,
    CASE WHEN r.status = 'graded' AND count(g.id) = 0 THEN 'graded_without_grade'
         WHEN count(g.id) > 0 AND r.status <> 'graded' THEN 'grade_without_graded_status' END AS kind
  FROM acc_reports r LEFT JOIN acc_grades g ON g.report_id = r.id GROUP BY r.id, r.status)
WHERE kind IS NOT NULL
