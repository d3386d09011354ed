-- Accepted rows of the bulk load, the derived final grades, the judged bonus
-- requests and the scenario grade view, stated row by row for DuckDB.
-- Grades are handled in integer cents; means round half away from zero.
v_instructors AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM instructors)),
acc_instructors AS (
  SELECT id,
    CASE WHEN length(first_name) > 32 THEN substr(first_name, 1, 32) ELSE first_name END AS first_name,
    CASE WHEN length(last_name) > 32 THEN substr(last_name, 1, 32) ELSE last_name END AS last_name,
    date_birth
  FROM v_instructors
  WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND length(rtrim(first_name, ' ')) <= 32 AND length(rtrim(last_name, ' ')) <= 32
    AND versions = 1),
v_student_groups AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM student_groups)),
acc_student_groups AS (
  SELECT id, instructor_id FROM v_student_groups
  WHERE id IS NOT NULL AND versions = 1
    AND (instructor_id IS NULL OR instructor_id IN (SELECT id FROM acc_instructors))),
v_students AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM students)),
acc_students AS (
  SELECT id,
    CASE WHEN length(first_name) > 32 THEN substr(first_name, 1, 32) ELSE first_name END AS first_name,
    CASE WHEN length(last_name) > 32 THEN substr(last_name, 1, 32) ELSE last_name END AS last_name,
    date_birth, group_id
  FROM v_students
  WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND date_birth IS NOT NULL
    AND length(rtrim(first_name, ' ')) <= 32 AND length(rtrim(last_name, ' ')) <= 32
    AND versions = 1
    AND (group_id IS NULL OR group_id IN (SELECT id FROM acc_student_groups))),
v_attack_scenarios AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
    CASE WHEN regexp_full_match(needed_time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?') THEN
      CAST(split_part(needed_time, ':', 1) AS BIGINT) * 3600
      + CAST(split_part(needed_time, ':', 2) AS BIGINT) * 60
      + coalesce(CAST(nullif(split_part(needed_time, ':', 3), '') AS BIGINT), 0) END AS secs,
    CAST(nullif(split_part(needed_time, ':', 2), '') AS BIGINT) AS mm,
    coalesce(CAST(nullif(split_part(needed_time, ':', 3), '') AS BIGINT), 0) AS ss
  FROM (SELECT DISTINCT * FROM attack_scenarios)),
acc_attack_scenarios AS (
  SELECT id, level, type, description, needed_time, instructor_id,
    secs AS needed_seconds
  FROM v_attack_scenarios
  WHERE id IS NOT NULL AND level IS NOT NULL AND type IS NOT NULL AND description IS NOT NULL
    AND needed_time IS NOT NULL AND instructor_id IS NOT NULL
    AND secs IS NOT NULL AND mm < 60 AND ss < 60 AND secs <= 86400
    AND level IN ('advanced', 'intermediate', 'beginner')
    AND type IN ('web', 'network', 'privilege_escalation', 'active_directory', 'password', 'crypto', 'forensics')
    AND versions = 1
    AND instructor_id IN (SELECT id FROM acc_instructors)),
v_cves AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
    CASE WHEN length(reference) > 32 THEN substr(reference, 1, 32) ELSE reference END AS s_reference,
    CASE WHEN length(name) > 32 THEN substr(name, 1, 32) ELSE name END AS s_name
  FROM (SELECT DISTINCT * FROM cves)),
acc_cves AS (
  SELECT c.id, c.s_reference AS reference, c.s_name AS name FROM v_cves c
  WHERE c.id IS NOT NULL AND c.reference IS NOT NULL AND c.name IS NOT NULL
    AND length(rtrim(c.reference, ' ')) <= 32 AND length(rtrim(c.name, ' ')) <= 32
    AND c.versions = 1
    AND NOT EXISTS (SELECT 1 FROM v_cves o WHERE o.s_reference = c.s_reference AND o.id < c.id)
    AND NOT EXISTS (SELECT 1 FROM v_cves o WHERE o.s_name = c.s_name AND o.id < c.id)),
acc_attack_scenario_cves AS (
  SELECT DISTINCT id_attack_scenario, id_cve FROM attack_scenario_cves
  WHERE id_attack_scenario IS NOT NULL AND id_cve IS NOT NULL
    AND id_attack_scenario IN (SELECT id FROM acc_attack_scenarios)
    AND id_cve IN (SELECT id FROM acc_cves)),
v_vms AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
    CASE WHEN length(ip) > 45 THEN substr(ip, 1, 45) ELSE ip END AS s_ip
  FROM (SELECT DISTINCT * FROM vms)),
acc_vms AS (
  SELECT v.id, v.s_ip AS ip, v.lab_id FROM v_vms v
  WHERE v.id IS NOT NULL AND v.ip IS NOT NULL AND length(rtrim(v.ip, ' ')) <= 45 AND v.versions = 1
    AND NOT EXISTS (SELECT 1 FROM v_vms o WHERE o.s_ip = v.s_ip AND o.id < v.id)),
v_exercises AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM exercises)),
acc_exercises AS (
  SELECT id, group_id, attack_scenario_id, vm_id, start_time, end_time FROM v_exercises
  WHERE id IS NOT NULL AND attack_scenario_id IS NOT NULL AND start_time IS NOT NULL
    AND end_time IS NOT NULL AND end_time > start_time AND versions = 1
    AND (group_id IS NULL OR group_id IN (SELECT id FROM acc_student_groups))
    AND attack_scenario_id IN (SELECT id FROM acc_attack_scenarios)
    AND (vm_id IS NULL OR vm_id IN (SELECT id FROM acc_vms))),
v_reports AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM reports)),
acc_reports AS (
  SELECT id, exercise_id, submitted_by, content, submitted_at, status FROM v_reports
  WHERE id IS NOT NULL AND exercise_id IS NOT NULL AND submitted_by IS NOT NULL
    AND content IS NOT NULL AND submitted_at IS NOT NULL AND status IS NOT NULL
    AND status IN ('submitted', 'under_review', 'graded') AND versions = 1
    AND exercise_id IN (SELECT id FROM acc_exercises)
    AND submitted_by IN (SELECT id FROM acc_students)),
v_grades AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM grades)),
acc_grades AS (
  SELECT id, exercise_id, exercise_grade, report_id, report_grade,
    CAST(round(exercise_grade * 100) AS BIGINT) AS ec,
    CAST(round(report_grade * 100) AS BIGINT) AS rc
  FROM v_grades
  WHERE id IS NOT NULL AND exercise_id IS NOT NULL AND exercise_grade IS NOT NULL
    AND report_id IS NOT NULL
    AND exercise_grade BETWEEN 0 AND 20 AND (report_grade IS NULL OR report_grade BETWEEN 0 AND 20)
    AND versions = 1
    AND exercise_id IN (SELECT id FROM acc_exercises)
    AND report_id IN (SELECT id FROM acc_reports)),
grades_f AS (
  -- final grade in cents: (4 x report + 6 x exercise) tenths of a cent, rounded half up (non-negative)
  SELECT *, (4 * rc + 6 * ec + 5) // 10 AS fc FROM acc_grades),
timing AS (
  SELECT e.id AS exercise_id, e.attack_scenario_id, e.group_id,
    epoch_us(e.end_time) - epoch_us(e.start_time) AS dur_us, a.needed_seconds
  FROM acc_exercises e JOIN acc_attack_scenarios a ON a.id = e.attack_scenario_id),
judged AS (
  SELECT r.id, r.student_id, r.exercise_id, r.bonus_grade,
    CASE
      WHEN t.dur_us < t.needed_seconds * 1000000 AND r.bonus_grade < 5 AND r.bonus_grade + 1 BETWEEN -5 AND 5
        THEN CASE WHEN r.student_id IN (SELECT id FROM acc_students) THEN 'accepted' ELSE 'unknown_student' END
      WHEN t.dur_us < t.needed_seconds * 1000000 AND r.bonus_grade < 5 THEN 'out_of_range'
      WHEN r.bonus_grade = 5 THEN 'max_reached'
      ELSE 'not_early' END AS outcome
  FROM (SELECT DISTINCT * FROM bonus_requests) r LEFT JOIN timing t ON t.exercise_id = r.exercise_id),
bonus AS (
  SELECT id, student_id, exercise_id, CAST(round(bonus_grade * 100) AS BIGINT) + 100 AS bc
  FROM judged WHERE outcome = 'accepted'),
attempt_points AS (
  -- each graded attempt once, with the sum and number of its final grades
  SELECT e.id AS exercise_id, e.group_id, e.attack_scenario_id,
    sum(g.fc) AS points, count(g.fc) AS graded, count(*) AS grade_rows
  FROM grades_f g JOIN acc_exercises e ON e.id = g.exercise_id
  GROUP BY ALL),
held_bonus AS (
  SELECT student_id, exercise_id, sum(bc) AS held, count(*) AS times FROM bonus GROUP BY ALL),
v1_agg AS (
  -- a bonus held several times on an attempt makes its grades weigh as often
  SELECT p.attack_scenario_id, m.id AS student_id, m.first_name, m.last_name,
    c.type AS scenario_type, c.level AS scenario_level,
    sum(p.points * coalesce(h.times, 1)) AS S, sum(p.graded * coalesce(h.times, 1)) AS N,
    coalesce(sum(h.held * p.grade_rows), 0) AS B
  FROM attempt_points p
  JOIN acc_students m USING (group_id)
  JOIN acc_attack_scenarios c ON c.id = p.attack_scenario_id
  LEFT JOIN held_bonus h ON h.exercise_id = p.exercise_id AND h.student_id = m.id
  GROUP BY ALL),
v1 AS (
  SELECT attack_scenario_id, student_id, first_name, last_name, scenario_type, scenario_level,
    CASE WHEN N > 0 THEN (2 * S + N) // (2 * N) END AS sg_cents,
    B AS tb_cents,
    CASE WHEN N = 0 THEN 0 ELSE least(greatest(
      sign(S + B * N) * ((2 * abs(S + B * N) + N) // (2 * N)), 0), 2000) END AS fsg_cents
  FROM v1_agg),
v1_out AS (
  SELECT attack_scenario_id, student_id, first_name, last_name, scenario_type, scenario_level,
    CAST(sg_cents / 100 AS DECIMAL(4,2)) AS scenario_grade,
    CAST(tb_cents / 100 AS DECIMAL(12,2)) AS total_bonus,
    CAST(fsg_cents / 100 AS DECIMAL(4,2)) AS final_scenario_grade
  FROM v1)
