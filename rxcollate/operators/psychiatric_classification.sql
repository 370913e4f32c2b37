-- psychiatric_classification: reference statement over the snapshot_rows expressions.
SELECT ndc,
  CAST(category = 'ADHD' AS INTEGER) AS ADHD,
  CAST(category = 'ANTIDEPRESSANT' AS INTEGER) AS ANTIDEPRESSANT,
  CAST(category = 'ANTIPSYCHOTIC' AS INTEGER) AS ANTIPSYCHOTIC,
  CAST(category = 'MOODSTABILIZER' AS INTEGER) AS MOODSTABILIZER,
  CAST(category = 'ANTIANXIETY' AS INTEGER) AS ANTIANXIETY,
  CAST(category = 'SLEEP' AS INTEGER) AS SLEEP
FROM psy_matches
