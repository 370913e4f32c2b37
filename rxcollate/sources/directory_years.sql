-- directory_years: reference statement over the snapshot_rows expressions.
SELECT year,
  CASE WHEN year BETWEEN 2000 AND 2005 THEN 'old' WHEN year BETWEEN 2006 AND 2010 THEN 'mid'
       WHEN year BETWEEN 2011 AND 2018 THEN 'new' END AS era,
  count(*) AS files
FROM cat GROUP BY year
