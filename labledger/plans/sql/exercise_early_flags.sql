SELECT exercise_id, attack_scenario_id, CAST(floor(dur_us / 1000000) AS BIGINT) AS duration_seconds,
  needed_seconds, dur_us < needed_seconds * 1000000 AS early
FROM timing
