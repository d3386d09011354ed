SELECT DISTINCT * FROM (
  SELECT id, 'level' AS column_name, level AS value FROM attack_scenarios
  WHERE level NOT IN ('advanced', 'intermediate', 'beginner')
  UNION ALL
  SELECT id, 'type', type FROM attack_scenarios
  WHERE type NOT IN ('web', 'network', 'privilege_escalation', 'active_directory', 'password', 'crypto', 'forensics'))
