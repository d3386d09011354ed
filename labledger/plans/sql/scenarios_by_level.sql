SELECT level, CAST(count(*) AS BIGINT) AS total FROM acc_attack_scenarios GROUP BY level ORDER BY total DESC
