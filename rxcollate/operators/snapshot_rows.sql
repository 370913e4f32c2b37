-- Yearly drug and ingredient rows of all three eras, from the raw tables
-- snapshot_files and snapshot_lines (DuckDB dialect). Common table
-- expressions shared by the reference statements of the collate, directory
-- and classifier queries.
tok(t) AS (
  -- Field values read as missing.
  SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
                 '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
),
pad(p) AS (SELECT ' ' || chr(9) || chr(13) || chr(10)),
cat AS (
  SELECT file_id, kind, capture_ts, manifest_pos, md5, landed_at,
         CAST(substr(capture_ts, 1, 4) AS INTEGER) AS year,
         CASE
           WHEN CAST(substr(capture_ts, 1, 4) AS INTEGER) BETWEEN 2000 AND 2005 THEN
             CASE kind WHEN 'listings' THEN 'old_listings' WHEN 'formulat' THEN 'old_formulat'
                       WHEN 'drugclas' THEN 'old_drugclas' END
           WHEN CAST(substr(capture_ts, 1, 4) AS INTEGER) BETWEEN 2006 AND 2010 THEN
             CASE WHEN kind = 'listings' AND capture_ts IN ('20070904060000') THEN 'mid_listings_wide'
                  WHEN kind = 'listings' THEN 'mid_listings'
                  WHEN kind = 'formulat' THEN 'mid_formulat'
                  WHEN kind = 'schedule' THEN 'mid_schedule' END
           WHEN CAST(substr(capture_ts, 1, 4) AS INTEGER) BETWEEN 2011 AND 2018 THEN
             CASE kind WHEN 'product' THEN 'product' END
         END AS layout
  FROM snapshot_files
),
lines_once AS (
  SELECT DISTINCT file_id, line_no, line FROM snapshot_lines
),
fw AS (
  -- Non-blank lines of fixed-width files, with the file's year and position.
  SELECT c.year, c.manifest_pos, l.file_id, l.line_no, c.layout, decode(l.line) AS t
  FROM lines_once l JOIN cat c USING (file_id), pad
  WHERE c.layout IS NOT NULL AND c.layout <> 'product' AND trim(decode(l.line), pad.p) <> ''
),
fw_raw AS (
  SELECT f.*,
    trim(substr(t, 1, CASE WHEN layout LIKE 'old%' THEN 10 ELSE 8 END), p) AS f_lookup
  FROM fw f, pad
),
listing_raw AS (
  SELECT year, manifest_pos, file_id, line_no, layout,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 1, 10), p) ELSE trim(substr(t, 1, 8), p) END AS lookup,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 11, 6), p) ELSE trim(substr(t, 9, 7), p) END AS lblcode,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 17, 4), p) ELSE trim(substr(t, 16, 5), p) END AS prodcode,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 21, 10), p) ELSE trim(substr(t, 21, 10), p) END AS strength,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 31, 10), p) ELSE trim(substr(t, 31, 11), p) END AS produnit,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 41, 1), p) ELSE trim(substr(t, 42, 2), p) END AS rx_otc,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 42, 25), p) END AS dosage,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 67, 7), p) END AS firm_no,
    CASE WHEN layout = 'mid_listings_wide' THEN trim(substr(t, 44, 8), p) END AS x,
    CASE WHEN layout = 'old_listings' THEN trim(substr(t, 74, 100), p)
         WHEN layout = 'mid_listings' THEN trim(substr(t, 44, 100), p)
         ELSE trim(substr(t, 52, 100), p) END AS tradename
  FROM fw, pad
  WHERE layout IN ('old_listings', 'mid_listings', 'mid_listings_wide')
),
listing_fields AS (
  SELECT year, manifest_pos, file_id, line_no, layout,
    CASE WHEN lookup IN (SELECT t FROM tok) THEN NULL ELSE lookup END AS lookup,
    CASE WHEN lblcode IN (SELECT t FROM tok) THEN NULL ELSE lblcode END AS lblcode,
    CASE WHEN prodcode IN (SELECT t FROM tok) THEN NULL ELSE prodcode END AS prodcode,
    CASE WHEN strength IN (SELECT t FROM tok) THEN NULL ELSE strength END AS strength,
    CASE WHEN produnit IN (SELECT t FROM tok) THEN NULL ELSE produnit END AS produnit,
    CASE WHEN rx_otc IN (SELECT t FROM tok) THEN NULL ELSE rx_otc END AS rx_otc,
    CASE WHEN dosage IN (SELECT t FROM tok) THEN NULL ELSE dosage END AS dosage,
    CASE WHEN firm_no IN (SELECT t FROM tok) THEN NULL ELSE firm_no END AS firm_no,
    CASE WHEN x IN (SELECT t FROM tok) THEN NULL ELSE x END AS x,
    CASE WHEN tradename IN (SELECT t FROM tok) THEN NULL ELSE tradename END AS tradename
  FROM listing_raw
),
listing_codes AS (
  SELECT *,
    CASE WHEN regexp_full_match(lblcode, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trunc(CAST(lblcode AS DOUBLE)) AS BIGINT) END AS lbl,
    CASE WHEN regexp_full_match(prodcode, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trunc(CAST(prodcode AS DOUBLE)) AS BIGINT) END AS prod
  FROM listing_fields
),
kept AS (
  -- Listings with numeric codes, once per year over all parsed fields.
  SELECT year, CASE WHEN layout = 'old_listings' THEN 'old' ELSE 'mid' END AS era,
    lookup, tradename,
    (CASE WHEN CAST(lbl AS VARCHAR) LIKE '-%'
          THEN '-' || lpad(substr(CAST(lbl AS VARCHAR), 2), CAST(greatest(length(CAST(lbl AS VARCHAR)), 5) - 1 AS INTEGER), '0')
          ELSE lpad(CAST(lbl AS VARCHAR), CAST(greatest(length(CAST(lbl AS VARCHAR)), 5) AS INTEGER), '0') END)
    || (CASE WHEN CAST(prod AS VARCHAR) LIKE '-%'
          THEN '-' || lpad(substr(CAST(prod AS VARCHAR), 2), CAST(greatest(length(CAST(prod AS VARCHAR)), 4) - 1 AS INTEGER), '0')
          ELSE lpad(CAST(prod AS VARCHAR), CAST(greatest(length(CAST(prod AS VARCHAR)), 4) AS INTEGER), '0') END) AS ndc,
    min(manifest_pos * 1000000000 + line_no) AS first_pos
  FROM listing_codes
  WHERE lbl IS NOT NULL AND prod IS NOT NULL
  GROUP BY year, CASE WHEN layout = 'old_listings' THEN 'old' ELSE 'mid' END, lookup, lbl, prod,
           strength, produnit, rx_otc, dosage, firm_no, x, tradename
),
sched AS (
  SELECT year,
    CASE WHEN trim(substr(t, 1, 8), p) IN (SELECT t FROM tok) THEN NULL ELSE trim(substr(t, 1, 8), p) END AS lookup,
    CASE WHEN trim(substr(t, 9, 1), p) IN (SELECT t FROM tok) THEN NULL ELSE trim(substr(t, 9, 1), p) END AS schedule,
    manifest_pos * 1000000000 + line_no AS pos
  FROM fw, pad WHERE layout = 'mid_schedule'
),
sched_once AS (
  SELECT year, lookup, schedule, min(pos) AS sched_pos FROM sched GROUP BY year, lookup, schedule
),
fixed_drugs AS (
  SELECT k.year, k.ndc, upper(k.tradename) AS name, CAST(NULL AS VARCHAR) AS proprietary_name,
    s.schedule, k.first_pos, s.sched_pos
  FROM kept k LEFT JOIN sched_once s
    ON k.era = 'mid' AND s.year = k.year AND s.lookup IS NOT DISTINCT FROM k.lookup
),
form AS (
  SELECT DISTINCT year, layout,
    CASE WHEN f_lookup IN (SELECT t FROM tok) THEN NULL ELSE f_lookup END AS lookup,
    CASE WHEN layout = 'old_formulat' THEN trim(substr(t, 11, 10), p) ELSE trim(substr(t, 9, 10), p) END AS amount,
    CASE WHEN layout = 'old_formulat' THEN trim(substr(t, 21, 5), p) ELSE trim(substr(t, 19, 6), p) END AS unit,
    CASE WHEN layout = 'old_formulat' THEN trim(substr(t, 26, 100), p) ELSE trim(substr(t, 25, 100), p) END AS ingredient
  FROM fw_raw, pad WHERE layout IN ('old_formulat', 'mid_formulat')
),
form_clean AS (
  SELECT DISTINCT year, CASE WHEN layout = 'old_formulat' THEN 'old' ELSE 'mid' END AS era, lookup,
    CASE WHEN amount IN (SELECT t FROM tok) THEN NULL ELSE amount END AS amount,
    CASE WHEN unit IN (SELECT t FROM tok) THEN NULL ELSE unit END AS unit,
    CASE WHEN ingredient IN (SELECT t FROM tok) THEN NULL ELSE ingredient END AS ingredient
  FROM form
),
fixed_ingredients AS (
  SELECT DISTINCT f.year, k.ndc, upper(f.ingredient) AS ingredient, f.amount, f.unit
  FROM form_clean f JOIN (SELECT DISTINCT year, era, lookup, ndc FROM kept) k
    ON f.year = k.year AND f.era = k.era AND f.lookup IS NOT DISTINCT FROM k.lookup
),
prod_lines AS (
  -- Product lines decoded from Latin-1, trailing CR removed.
  SELECT c.year, c.manifest_pos, l.file_id, l.line_no,
    regexp_replace(array_to_string(list_transform(range(0, octet_length(l.line)),
      lambda i: chr(('0x' || substr(hex(l.line), 2 * i + 1, 2))::INTEGER)), ''), chr(13) || '$', '') AS t
  FROM lines_once l JOIN cat c USING (file_id)
  WHERE c.layout = 'product'
),
prod_sniff AS (
  SELECT file_id, len(string_split(arg_min(t, line_no), chr(9))) AS fields,
    string_split(arg_min(t, line_no), chr(9))[1] IN ('PRODUCTNDC', 'PRODUCTID') AS header,
    min(line_no) AS first_line_no
  FROM prod_lines GROUP BY file_id
),
prod_split AS (
  SELECT p.year, p.manifest_pos, p.file_id, p.line_no, s.fields,
    list_transform(string_split(p.t, chr(9)), lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"'
      THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
  FROM prod_lines p JOIN prod_sniff s USING (file_id)
  WHERE NOT (s.header AND p.line_no = s.first_line_no) AND trim(p.t, ' ' || chr(13)) <> ''
),
prod_pick AS (
  SELECT year, manifest_pos, file_id, line_no,
    CASE WHEN fields IN (16, 17) THEN v[1] ELSE v[2] END AS ndc,
    CASE WHEN fields IN (16, 17) THEN v[3] ELSE v[4] END AS proprietary_name,
    CASE WHEN fields IN (16, 17) THEN v[5] ELSE v[6] END AS name,
    CASE WHEN fields IN (16, 17) THEN v[13] ELSE v[14] END AS ingredient,
    CASE WHEN fields IN (16, 17) THEN v[14] ELSE v[15] END AS amount,
    CASE WHEN fields IN (16, 17) THEN v[15] ELSE v[16] END AS unit,
    CASE WHEN fields = 16 THEN NULL WHEN fields = 17 THEN v[17] ELSE v[18] END AS schedule
  FROM prod_split
),
prod_fields AS (
  SELECT year, manifest_pos, file_id, line_no,
    CASE WHEN ndc IN (SELECT t FROM tok) THEN NULL ELSE ndc END AS ndc,
    CASE WHEN proprietary_name IN (SELECT t FROM tok) THEN NULL ELSE proprietary_name END AS proprietary_name,
    CASE WHEN name IN (SELECT t FROM tok) THEN NULL ELSE name END AS name,
    CASE WHEN ingredient IN (SELECT t FROM tok) THEN NULL ELSE ingredient END AS ingredient,
    CASE WHEN amount IN (SELECT t FROM tok) THEN NULL ELSE amount END AS amount,
    CASE WHEN unit IN (SELECT t FROM tok) THEN NULL ELSE unit END AS unit,
    CASE WHEN schedule IN (SELECT t FROM tok) THEN NULL ELSE schedule END AS schedule
  FROM prod_pick
),
prod_rows AS (
  SELECT *,
    CASE WHEN ndc IS NULL THEN 'null_ndc'
         WHEN ingredient IS NOT NULL AND amount IS NOT NULL AND unit IS NOT NULL
              AND (len(string_split(ingredient, ';')) <> len(string_split(amount, ';'))
                   OR len(string_split(amount, ';')) <> len(string_split(unit, ';')))
         THEN 'unequal_lists' END AS reject,
    upper(split_part(upper(ndc), '-', 1)) AS ndc_left,
    CASE WHEN position('-' IN ndc) > 0 THEN upper(substr(ndc, position('-' IN ndc) + 1)) ELSE '' END AS ndc_right
  FROM prod_fields
),
prod_kept AS (
  SELECT year,
    (CASE WHEN ndc_left SIMILAR TO '[+-].*'
          THEN substr(ndc_left, 1, 1) || lpad(substr(ndc_left, 2), CAST(greatest(length(ndc_left), 5) - 1 AS INTEGER), '0')
          ELSE lpad(ndc_left, CAST(greatest(length(ndc_left), 5) AS INTEGER), '0') END)
    || (CASE WHEN ndc_right SIMILAR TO '[+-].*'
          THEN substr(ndc_right, 1, 1) || lpad(substr(ndc_right, 2), CAST(greatest(length(ndc_right), 4) - 1 AS INTEGER), '0')
          ELSE lpad(ndc_right, CAST(greatest(length(ndc_right), 4) AS INTEGER), '0') END) AS ndc,
    upper(proprietary_name) AS proprietary_name, upper(name) AS name, ingredient, amount, unit,
    CASE schedule WHEN 'CI' THEN '1' WHEN 'CII' THEN '2' WHEN 'CIII' THEN '3' WHEN 'CIV' THEN '4'
                  WHEN 'CV' THEN '5' END AS schedule,
    manifest_pos * 1000000000 + line_no AS pos
  FROM prod_rows WHERE reject IS NULL
),
prod_once AS (
  SELECT year, ndc, proprietary_name, name, ingredient, amount, unit, schedule, min(pos) AS first_pos
  FROM prod_kept GROUP BY year, ndc, proprietary_name, name, ingredient, amount, unit, schedule
),
prod_items AS (
  SELECT year, ndc,
    unnest(string_split(ingredient, ';')) AS i, unnest(string_split(amount, ';')) AS a,
    unnest(string_split(unit, ';')) AS u
  FROM prod_once
  WHERE ingredient IS NOT NULL AND amount IS NOT NULL AND unit IS NOT NULL
),
new_ingredients AS (
  SELECT DISTINCT year, ndc,
    upper(regexp_replace(i, '^\s+|\s+$', '', 'g')) AS ingredient,
    regexp_replace(a, '^\s+|\s+$', '', 'g') AS amount,
    upper(split_part(regexp_replace(u, '^\s+|\s+$', '', 'g'), '/', 1)) AS unit
  FROM prod_items
),
yearly_drugs AS (
  SELECT year, ndc, name, proprietary_name, schedule, first_pos, sched_pos FROM fixed_drugs
  UNION ALL
  SELECT year, ndc, name, proprietary_name, schedule, first_pos, NULL FROM prod_once
),
yearly_ingredients AS (
  SELECT year, ndc, ingredient, amount, unit FROM fixed_ingredients
  UNION ALL
  SELECT year, ndc, ingredient, amount, unit FROM new_ingredients
),
drug_dir AS (
  SELECT ndc,
    CASE WHEN name IN (SELECT t FROM tok) THEN NULL ELSE name END AS name,
    CASE WHEN proprietary_name IN (SELECT t FROM tok) THEN NULL ELSE proprietary_name END AS proprietary_name,
    CASE WHEN schedule IN (SELECT t FROM tok) THEN NULL ELSE schedule END AS schedule
  FROM yearly_drugs
  QUALIFY row_number() OVER (PARTITION BY ndc
    ORDER BY year DESC, first_pos DESC, coalesce(sched_pos, -1) DESC) = 1
),
ing_dir AS (
  SELECT DISTINCT
    CASE WHEN ndc IN (SELECT t FROM tok) THEN NULL ELSE ndc END AS ndc,
    CASE WHEN ingredient IN (SELECT t FROM tok) THEN NULL ELSE ingredient END AS ingredient,
    CASE WHEN amount IN (SELECT t FROM tok) THEN NULL ELSE amount END AS amount,
    CASE WHEN unit IN (SELECT t FROM tok) THEN NULL ELSE unit END AS unit
  FROM yearly_ingredients
),
row_codes AS (
  SELECT ndc, ingredient, amount, regexp_replace(unit, '^\s+|\s+$', '', 'g') AS unit,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(amount) AS DOUBLE) END AS amount_value,
    split_part(ingredient, ' ', 1) AS firstword
  FROM ing_dir
  WHERE ndc IS NOT NULL AND length(regexp_replace(ndc, '[^0-9]', '', 'g')) = 9
    AND ingredient IS NOT NULL AND ingredient <> '' AND amount IS NOT NULL
),
row_mg AS (
  SELECT *, amount_value * CASE unit WHEN 'UG' THEN 0.001 WHEN 'MCG' THEN 0.001 WHEN 'MG' THEN 1.0
                                     WHEN 'G' THEN 1000.0 WHEN 'GM' THEN 1000.0 WHEN 'KG' THEN 1000000.0
                                END::DOUBLE AS mg,
    CASE firstword WHEN 'CODEINE' THEN 30 WHEN 'FENTANYL' THEN 0.0125 WHEN 'HYDROCODONE' THEN 5
      WHEN 'HYDROMORPHONE' THEN 2 WHEN 'MEPERIDINE' THEN 0 WHEN 'MORPHINE' THEN 10
      WHEN 'OXYCODONE' THEN 5 WHEN 'OXYMORPHONE' THEN 5 WHEN 'TAPENTADOL' THEN 50
      WHEN 'TRAMADOL' THEN 50 END::DOUBLE AS threshold
  FROM row_codes
),
row_coded AS (
  SELECT ndc, ingredient, amount, unit, amount_value, mg, firstword,
    CASE WHEN threshold IS NULL THEN 0 WHEN mg >= threshold THEN 1 ELSE -1 END AS opioid,
    CASE WHEN firstword IN ('BUPRENORPHINE', 'METHADONE', 'NALOXONE', 'NALTREXONE') THEN 1 ELSE 0 END AS recovery
  FROM row_mg
),
opioid_codes AS (
  SELECT ndc, max(opioid) AS opioid, max(recovery) AS recovery FROM row_coded GROUP BY ndc
),
psy_kept AS (
  SELECT ndc, ingredient FROM ing_dir
  WHERE ndc IS NOT NULL AND length(regexp_replace(ndc, '[^0-9]', '', 'g')) = 9
    AND ingredient IS NOT NULL AND ingredient <> ''
),
psy_matches AS (
  SELECT c.category, c.ingredient, k.ndc
  FROM category_entries c LEFT JOIN psy_kept k ON k.ingredient = c.ingredient
)
