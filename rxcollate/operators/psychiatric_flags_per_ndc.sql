-- psychiatric_flags_per_ndc: reference statement over the snapshot_rows expressions.
SELECT ndc,
  max(CAST(category = 'ADHD' AS INTEGER)) AS ADHD,
  max(CAST(category = 'ANTIDEPRESSANT' AS INTEGER)) AS ANTIDEPRESSANT,
  max(CAST(category = 'ANTIPSYCHOTIC' AS INTEGER)) AS ANTIPSYCHOTIC,
  max(CAST(category = 'MOODSTABILIZER' AS INTEGER)) AS MOODSTABILIZER,
  max(CAST(category = 'ANTIANXIETY' AS INTEGER)) AS ANTIANXIETY,
  max(CAST(category = 'SLEEP' AS INTEGER)) AS SLEEP
FROM psy_matches WHERE ndc IS NOT NULL GROUP BY ndc
