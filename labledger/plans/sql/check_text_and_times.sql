SELECT DISTINCT * FROM (
  SELECT 'instructors' AS table_name, id AS row_id, 'first_name' AS column_name, first_name AS value
    FROM instructors WHERE length(rtrim(first_name, ' ')) > 32
  UNION ALL SELECT 'instructors', id, 'last_name', last_name FROM instructors WHERE length(rtrim(last_name, ' ')) > 32
  UNION ALL SELECT 'students', id, 'first_name', first_name FROM students WHERE length(rtrim(first_name, ' ')) > 32
  UNION ALL SELECT 'students', id, 'last_name', last_name FROM students WHERE length(rtrim(last_name, ' ')) > 32
  UNION ALL SELECT 'cves', id, 'reference', reference FROM cves WHERE length(rtrim(reference, ' ')) > 32
  UNION ALL SELECT 'cves', id, 'name', name FROM cves WHERE length(rtrim(name, ' ')) > 32
  UNION ALL SELECT 'vms', id, 'ip', ip FROM vms WHERE length(rtrim(ip, ' ')) > 45
  UNION ALL SELECT 'attack_scenarios', id, 'needed_time', needed_time FROM v_attack_scenarios
    WHERE needed_time IS NOT NULL AND NOT (secs IS NOT NULL AND mm < 60 AND ss < 60 AND secs <= 86400))
