SELECT type, CAST(count(*) AS BIGINT) AS total FROM acc_attack_scenarios GROUP BY type
