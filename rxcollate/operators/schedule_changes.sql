-- schedule_changes: reference statement over the snapshot_rows expressions.
SELECT ndc, year, old_schedule, new_schedule FROM (
  SELECT ndc, year, schedule AS new_schedule,
    lag(schedule) OVER w AS old_schedule, row_number() OVER w AS k
  FROM (SELECT ndc, year, first_pos, sched_pos,
          CASE WHEN schedule IN (SELECT t FROM tok) THEN NULL ELSE schedule END AS schedule
        FROM yearly_drugs)
  WINDOW w AS (PARTITION BY ndc ORDER BY year, first_pos, coalesce(sched_pos, -1)))
WHERE k > 1 AND old_schedule IS DISTINCT FROM new_schedule
