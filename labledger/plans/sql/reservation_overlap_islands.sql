, req AS (
  SELECT r.* FROM reservation_requests r WHERE r.end_time > r.start_time AND r.lab_id IS NOT NULL
    AND (r.instructor_id IS NULL OR r.instructor_id IN (SELECT id FROM acc_instructors))),
ordered AS (
  SELECT *, max(end_time) OVER (PARTITION BY lab_id ORDER BY start_time, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM req),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time >= prev_end THEN 1 ELSE 0 END)
    OVER (PARTITION BY lab_id ORDER BY start_time, id ROWS UNBOUNDED PRECEDING) AS island FROM ordered)
SELECT id, lab_id, min(id) OVER (PARTITION BY lab_id, island) AS island_id,
  CAST(count(*) OVER (PARTITION BY lab_id, island) AS BIGINT) AS island_size
FROM numbered
