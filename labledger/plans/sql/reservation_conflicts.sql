, req AS (
  SELECT r.*, (r.end_time > r.start_time AND (r.instructor_id IS NULL
      OR r.instructor_id IN (SELECT id FROM acc_instructors))) AS valid
  FROM reservation_requests r)
SELECT a.id, a.lab_id,
  CASE WHEN NOT a.valid THEN 'invalid'
       WHEN EXISTS (SELECT 1 FROM req b WHERE b.valid AND b.lab_id = a.lab_id AND b.id < a.id
                    AND a.start_time < b.end_time AND a.end_time > b.start_time) THEN 'conflict'
       ELSE 'clear' END AS outcome
FROM req a
