SELECT b.id, CAST(b.bc / 100 AS DECIMAL(4,2)) AS old_bonus,
  CAST(CASE WHEN o = 'accepted' THEN b.bc + 100 ELSE b.bc END / 100 AS DECIMAL(4,2)) AS new_bonus,
  o AS outcome
FROM (SELECT b.*, CASE
        WHEN t.dur_us < t.needed_seconds * 1000000 AND b.bc < 500 AND b.bc + 100 BETWEEN -500 AND 500 THEN 'accepted'
        WHEN t.dur_us < t.needed_seconds * 1000000 AND b.bc < 500 THEN 'out_of_range'
        WHEN b.bc = 500 THEN 'max_reached' ELSE 'not_early' END AS o
      FROM bonus b LEFT JOIN timing t ON t.exercise_id = b.exercise_id) b
