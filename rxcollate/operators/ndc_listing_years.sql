-- ndc_listing_years: reference statement over the snapshot_rows expressions.
SELECT ndc, min(year) AS first_year, max(year) AS last_year,
  CAST(count(DISTINCT year) AS INTEGER) AS years FROM yearly_drugs GROUP BY ndc
