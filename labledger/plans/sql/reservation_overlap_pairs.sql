, req AS (
  SELECT r.* FROM reservation_requests r WHERE r.end_time > r.start_time AND r.lab_id IS NOT NULL
    AND (r.instructor_id IS NULL OR r.instructor_id IN (SELECT id FROM acc_instructors)))
SELECT a.id AS first_id, b.id AS second_id, a.lab_id,
  CAST((epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time))) // 1000000 AS BIGINT)
    AS overlap_seconds
FROM req a JOIN req b ON a.lab_id = b.lab_id AND a.id < b.id
  AND a.start_time < b.end_time AND a.end_time > b.start_time
