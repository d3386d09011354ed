SELECT e.attack_scenario_id, CAST(count(*) AS BIGINT) AS reports,
  CAST(count(*) FILTER (WHERE epoch_us(r.submitted_at) < epoch_us(e.end_time)) AS BIGINT) AS before_end,
  avg(epoch_us(r.submitted_at) - epoch_us(e.end_time)) / 60000000.0 AS mean_delay_minutes
FROM acc_reports r JOIN acc_exercises e ON e.id = r.exercise_id GROUP BY e.attack_scenario_id
