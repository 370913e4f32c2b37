"""Hand-worked collation, directory and classifier cases on made-up snapshots."""

from snapshots import Store, fixed, product_line

from rxcollate import jobs
from rxcollate.operators import classify, collate, directory
from rxcollate.sources.catalog import snapshot_catalog


def old_listing(lookup, lbl, prod, name, **kw):
    return fixed("old_listings", lookup=lookup, lblcode=lbl, prodcode=prod, tradename=name, **kw)


def old_form(lookup, amount, unit, ingredient):
    return fixed("old_formulat", lookup=lookup, ai_strength=amount, ai_unit=unit, active_ingred=ingredient)


def mid_listing(lookup, lbl, prod, name):
    return fixed("mid_listings", lookup=lookup, lblcode=lbl, prodcode=prod, tradename=name)


def build(spark, store):
    files, lines = store.frames(spark)
    c = collate.collate_all(snapshot_catalog(files), lines)
    drugs = {r.ndc: r for r in directory.drug_directory(c.drugs).collect()}
    ings = {tuple(r) for r in directory.ingredient_directory(c.ingredients).collect()}
    return drugs, ings, c


def test_last_row_rules(spark):
    s = Store()
    # A, B, A within one year: keep-first within the year leaves B last.
    s.add("listings", "20030101000000", [old_listing("L1", "2", "14", "a")])
    s.add("listings", "20030201000000", [old_listing("L1", "2", "14", "b")])
    s.add("listings", "20030301000000", [old_listing("L1", "2", "14", "a")])
    # A, B, A across years: the last year wins.
    s.add("listings", "20010101000000", [old_listing("M1", "3", "15", "A")])
    s.add("listings", "20020101000000", [old_listing("M1", "3", "15", "B")])
    s.add("listings", "20040101000000", [old_listing("M1", "3", "15", "A")])
    # Manifest order, not capture time: 13 October listed before 7 October.
    s.add("listings", "20051013000000", [old_listing("N1", "4", "16", "A")])
    s.add("listings", "20051007000000", [old_listing("N1", "4", "16", "B")])
    # Codes that are not numbers are dropped; 1E2 and 12.7 are read as numbers.
    s.add("listings", "20050101000000", [old_listing("P1", "*123", "1", "X"),
                                         old_listing("P2", "5", "1E2", "Y"),
                                         old_listing("P3", "5", "12.7", "Z")])
    drugs, _, c = build(spark, s)
    assert drugs["000020014"].name == "B"
    assert drugs["000030015"].name == "A"
    assert drugs["000040016"].name == "B"
    assert "000050100" in drugs and "000050012" in drugs
    assert not any(k.endswith("0001") and drugs[k].name == "X" for k in drugs)
    assert all(r.schedule is None and r.proprietary_name is None for r in drugs.values())


def test_schedules_and_blank_later(spark):
    s = Store()
    s.add("listings", "20070101000000", [mid_listing("K1", "11", "22", "Alpha")])
    s.add("schedule", "20070101000000", [fixed("mid_schedule", lookup="K1", schedule="3"),
                                         fixed("mid_schedule", lookup="K1", schedule="2")])
    s.add("listings", "20100101000000", [mid_listing("K2", "33", "44", "Beta")])
    s.add("schedule", "20100101000000", [fixed("mid_schedule", lookup="K2", schedule="2")])
    s.add("product", "20120101000000", [product_line(17, ndc="33-44", name="beta", proprietary_name="b")])
    drugs, _, c = build(spark, s)
    assert drugs["000110022"].schedule == "2"
    assert drugs["000330044"].schedule is None
    assert drugs["000330044"].proprietary_name == "B"
    rows = c.drugs.where("ndc = '000110022'").collect()
    assert sorted(r.schedule for r in rows) == ["2", "3"]


def test_lookup_joins_span_one_year(spark):
    s = Store()
    s.add("formulat", "20030101000000", [old_form("Q1", "5", "MG", "codeine phosphate")])
    s.add("listings", "20040101000000", [old_listing("Q1", "7", "1", "Late")])
    s.add("listings", "20020101000000", [old_listing("R1", "8", "1", "One"),
                                         old_listing("R1", "9", "1", "Two")])
    s.add("formulat", "20020101000000", [old_form("R1", "5", "MG", "MORPHINE SULFATE")])
    s.add("listings", "20010101000000", [old_listing("S1", "6", "1", "S")])
    s.add("formulat", "20010101000000", [old_form("S1", "5", "MG", "X")])
    s.add("formulat", "20010601000000", [old_form("S1", "5.0", "MG", "X")])
    _, ings, _ = build(spark, s)
    assert not any(i[0] == "000070001" for i in ings)
    assert ("000080001", "MORPHINE SULFATE", "5", "MG") in ings
    assert ("000090001", "MORPHINE SULFATE", "5", "MG") in ings
    assert {("000060001", "X", "5", "MG"), ("000060001", "X", "5.0", "MG")} <= ings


def test_new_era_lists_and_layouts(spark):
    s = Store()
    header = "\t".join(["PRODUCTNDC"] + [f"H{i}" for i in range(15)])
    s.add("product", "20130101000000", [
        header,
        product_line(16, ndc="1-2", name="x", ingredient="Acetaminophen; Codeine Phosphate",
                     amount="120; 12", unit="mg/5mL; mg/5mL"),
        product_line(16, ndc="3-4", name="y", ingredient="a; A", amount="1; 1", unit="mg/1; MG/mL"),
        product_line(16, ndc="5-6", name="z", ingredient="A; B", amount="1", unit="mg/1; mg/1"),
        product_line(16, ndc="7-8", name="w", ingredient="A", unit="mg/1"),
        product_line(16, name="no code"),
    ])
    s.add("product", "20140101000000", [
        product_line(20, ndc="9-10", name="crème", proprietary_name="\"Q, R\"", schedule="CII"),
    ], encoding="latin-1")
    s.add("listings", "20110101000000", [mid_listing("Z1", "99", "99", "Skipped")])
    drugs, ings, c = build(spark, s)
    assert ("000010002", "ACETAMINOPHEN", "120", "MG") in ings
    assert ("000010002", "CODEINE PHOSPHATE", "12", "MG") in ings
    assert [i for i in ings if i[0] == "000030004"] == [("000030004", "A", "1", "MG")]
    assert "000050006" not in drugs
    assert "000070008" in drugs and not any(i[0] == "000070008" for i in ings)
    assert drugs["000090010"].name == "CRÈME"
    assert drugs["000090010"].proprietary_name == "Q, R"
    assert drugs["000090010"].schedule == "2"
    assert "000990099" not in drugs
    assert len(drugs) == 4


def test_opioid_cases(spark):
    rows = [
        ("000000001", "OXYCODONE HYDROCHLORIDE", "5", "MG"),
        ("000000002", "CODEINE PHOSPHATE", "15", "MG"),
        ("000000003", "CODEINE PHOSPHATE", "15", "MG"),
        ("000000003", "ACETAMINOPHEN", "300", "MG"),
        ("000000004", "FENTANYL", "12.5", "UG"),
        ("000000005", "FENTANYL", "12", "UG"),
        ("000000006", "MEPERIDINE HYDROCHLORIDE", "1", "ML"),
        ("000000007", "MORPHINE SULFATE", "30", "mg"),
        ("000000008", "MORPHINE SULFATE", "0.02", "G"),
        ("000000008", "NALTREXONE HYDROCHLORIDE", "0.8", "MG"),
        ("000000009", "APOMORPHINE", "10", "MG"),
        ("000000010", "METHADONE HYDROCHLORIDE", None, "MG"),
    ]
    ing = spark.createDataFrame(rows, "ndc string, ingredient string, amount string, unit string")
    got = {r.ndc: (r.opioid, r.recovery) for r in
           classify.opioid_classification(classify.ingredient_opioid_codes(ing)).collect()}
    assert got == {
        "000000001": (1, 0), "000000002": (-1, 0), "000000003": (0, 0), "000000004": (1, 0),
        "000000005": (-1, 0), "000000006": (-1, 0), "000000007": (-1, 0), "000000008": (1, 1),
        "000000009": (0, 0),
    }


def test_psychiatric_cases(spark):
    cats = spark.createDataFrame(
        [("ANTIDEPRESSANT", "TRAZODONE HYDROCHLORIDE"), ("SLEEP", "TRAZODONE HYDROCHLORIDE"),
         ("ANTIPSYCHOTIC", "RISPERIDONE"), ("ANTIPSYCHOTIC", "HALOPERIDOL"), ("SLEEP", "MELATONIN")],
        "category string, ingredient string")
    ing = spark.createDataFrame(
        [("000000001", "TRAZODONE HYDROCHLORIDE", "50", "MG"), ("000000002", "RISPERIDONE", "1", "MG"),
         ("000000002", "RISPERIDONE", "2", "MG"), ("000000003", "HALOPERIDOL DECANOATE", "5", "MG")],
        "ndc string, ingredient string, amount string, unit string")
    rows = [tuple(r) for r in classify.category_indicators(classify.category_matches(cats, ing)).collect()]
    assert sorted(rows, key=str) == sorted([
        ("000000001", 0, 1, 0, 0, 0, 0), ("000000001", 0, 0, 0, 0, 0, 1),
        ("000000002", 0, 0, 1, 0, 0, 0), ("000000002", 0, 0, 1, 0, 0, 0),
        (None, 0, 0, 1, 0, 0, 0), (None, 0, 0, 0, 0, 0, 1),
    ], key=str)
    unmatched = {tuple(r) for r in classify.unmatched_category_entries(cats, ing).collect()}
    assert unmatched == {("ANTIPSYCHOTIC", "HALOPERIDOL"), ("SLEEP", "MELATONIN")}


def test_ingredient_jobs_do_not_collate_drug_rows(spark, tmp_out, monkeypatch):
    s = Store()
    s.add("listings", "20030101000000", [
        old_listing("L1", "2", "14", "a", strength="5"), old_listing("L1", "2", "14", "b"), old_listing("", "7", "8", "no lookup"),
        old_listing("L2", "x", "1", "bad code"), old_listing("", "", "", "name only")])
    s.add("formulat", "20030101000000", [
        old_form("L1", "5", "MG", "codeine"), old_form("", "1", "G", "talc"), old_form("L2", "1", "MG", "zinc")])
    s.add("listings", "20070904060000", [fixed("mid_listings_wide", lookup="K1", lblcode="11", prodcode="22", x="x", tradename="c")])
    s.add("formulat", "20070904060000", [fixed("mid_formulat", lookup="K1", ai_strength="3", ai_unit="MG", active_ingred="iron")])
    s.add("product", "20150101000000", [
        product_line(17, ndc="3-4", ingredient="X; y", amount="1;2", unit="MG/1;G"), product_line(17, ndc="3-5", ingredient="X;y", amount="1", unit="MG")])
    folder = s.write(spark, tmp_out)
    expected = {tuple(r) for r in directory.ingredient_directory(build(spark, s)[2].ingredient_rows).collect()}
    monkeypatch.setattr(collate, "shared_rows", None)
    monkeypatch.setattr(collate, "distinct_products", None)
    found = [tuple(r) for r in jobs.ingredient_directory(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected == {
        ("000020014", "CODEINE", "5", "MG"), ("000070008", "TALC", "1", "G"), ("000110022", "IRON", "3", "MG"),
        ("000030004", "X", "1", "MG"), ("000030004", "Y", "2", "G")}
