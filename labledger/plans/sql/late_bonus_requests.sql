, r AS (SELECT DISTINCT id, requested_at FROM bonus_requests),
p AS (SELECT *, max(requested_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM r)
SELECT id, requested_at, CAST((epoch_us(latest) - epoch_us(requested_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM p WHERE epoch_us(latest) - epoch_us(requested_at) > 86400000000
