SELECT scenario_level, CAST(count(*) AS BIGINT) AS results, CAST(count(DISTINCT student_id) AS BIGINT) AS students,
  avg(fsg_cents) / 100.0 AS mean_final
FROM v1 GROUP BY scenario_level
