"""Periods of a drug's data, positions of yearly rows, and claims, on made-up snapshots."""

from snapshots import Store, fixed, product_line

from rxcollate import jobs
from rxcollate.operators.claims import claims_report, match_claims


def _store(spark, folder):
    s = Store()
    for year, name in ((2001, "A"), (2002, "A"), (2004, "B"), (2005, "A")):
        s.add("listings", f"{year}0101000000", [fixed("old_listings", lookup="L", lblcode="2", prodcode="14", tradename=name)])
    s.add("listings", "20070101000000", [fixed("mid_listings", lookup="K", lblcode="3", prodcode="15", tradename="C")])
    s.add("schedule", "20070101000000", ["", fixed("mid_schedule", lookup="K", schedule="2")])
    s.add("product", "20120101000000", [product_line(17, ndc="4-16", name="d"), product_line(17, name="no code")])
    s.add("product", "20130101000000", [product_line(17, ndc="5-17", name="e")], md5="wrong")
    return s.write(spark, folder)


def test_periods_rows_and_claims(spark, tmp_path):
    folder = _store(spark, str(tmp_path))
    periods = sorted((r.first_year, r.last_year, r.name) for r in jobs.drug_history(spark, folder).where("ndc = '000020014'").collect())
    assert periods == [(2001, 2002, "A"), (2004, 2004, "B"), (2005, 2005, "A")]

    rows = {(r.year, r.ndc): tuple(r)[5:] for r in jobs.yearly_drug_rows(spark, folder).collect()}
    assert rows[2007, "000030015"] == (5, 1, 6, 2)
    assert rows[2012, "000040016"] == (7, 1, None, None)
    assert not any(year == 2013 for year, _ in rows)  # its checksum is wrong

    rejects = {(r.year, r.reason): (r.rejected, r.product_lines) for r in jobs.quarantine_summary(spark, folder).collect()}
    assert rejects == {(2012, "null_ndc"): (1, 2), (2012, "unequal_lists"): (0, 2),
                       (2013, "null_ndc"): (0, 1), (2013, "unequal_lists"): (0, 1)}

    s = jobs.Store(spark, folder)
    claims = spark.createDataFrame(  # made-up claims
        [(1, "000020014"), (2, "000050017"), (3, "999999999"), (4, None), (5, "000050017")], "claim_id long, ndc string"
    ).selectExpr("claim_id", "DATE'2014-02-03' AS fill_date", "ndc")
    matched = match_claims(claims, s.drug_directory, s.opioid_codes, s.collated.drugs)
    got = {r.claim_id: (r.matched, r.name, r.in_latest_year) for r in matched.collect()}
    assert got == {1: (True, "A", False), 2: (True, "E", True), 3: (False, None, False), 4: (False, None, False), 5: (True, "E", True)}
    assert [tuple(r) for r in claims_report(matched).collect()] == [(2014, 5, 3, 2)]
