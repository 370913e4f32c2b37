-- parallel_list_rejects: reference statement over the snapshot_rows expressions.
SELECT file_id, line_no, reject AS reason,
  CASE WHEN reject = 'unequal_lists' THEN CAST(len(string_split(ingredient, ';')) AS INTEGER) END AS ingredients,
  CASE WHEN reject = 'unequal_lists' THEN CAST(len(string_split(amount, ';')) AS INTEGER) END AS amounts,
  CASE WHEN reject = 'unequal_lists' THEN CAST(len(string_split(unit, ';')) AS INTEGER) END AS units
FROM prod_rows WHERE reject IS NOT NULL
