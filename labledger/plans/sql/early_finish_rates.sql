SELECT attack_scenario_id, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE dur_us < needed_seconds * 1000000) AS BIGINT) AS early_attempts,
  count(*) FILTER (WHERE dur_us < needed_seconds * 1000000) / count(*) AS early_share
FROM timing GROUP BY attack_scenario_id
