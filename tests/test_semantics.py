"""Decisions on ambiguous semantics, each pinned on small made-up rows.

All ids, names and numbers below are invented for these tests.
"""

from __future__ import annotations

import datetime as dt

from rimon.functions.text import is_blank
from rimon.operators import history as hist
from rimon.operators import publications as pub
from rimon.sources.delimited import read_delimited

LOG = ("ds_id string, ds_name string, totals string, publications string, research_data string, "
       "research_software string, other_products string, date_retrieved string, seq bigint")


def test_shared_source_counts_once_per_date_and_fully_per_organisation(spark):
    # Source s1 is linked to two organisations, so each run logs it twice with equal counts.
    log = spark.createDataFrame([
        ("s1", "Repo one", "10", "6", "2", "1", "1", "2025-01-02", 1),
        ("s1", "Repo one", "10", "6", "2", "1", "1", "2025-01-02", 2),
        ("s2", "Repo two", "5", "5", "0", "0", "0", "2025-01-02", 3),
    ], LOG)
    history, quarantine = hist.clean_history(log)
    assert history.count() == 2 and quarantine.count() == 0
    links = spark.createDataFrame([("o1", "s1"), ("o2", "s1"), ("o2", "s2"), (None, "s2")], "org_id string, ds_id string")
    totals = {r.org_id: (r.source_total, r.n_linked) for r in hist.org_source_totals(links, history).collect()}
    assert totals["o1"] == (10, 1) and totals["o2"] == (15, 2)


def test_unreadable_dates_are_quarantined_not_guessed(spark):
    log = spark.createDataFrame([
        ("s1", "", "1", "1", "0", "0", "0", "2025-01-02", 1),
        ("s1", "", "n/a", "", "-", "NaN", "12.0", "02/01/2025", 2),
        ("s1", "", "3", "3", "0", "0", "0", "", 3),
    ], LOG)
    history, quarantine = hist.clean_history(log)
    assert [r.seq for r in quarantine.orderBy("seq").collect()] == [2, 3]
    row = history.collect()[0]
    assert row.snapshot_date == dt.date(2025, 1, 2) and row.ds_name is None and row.totals == 1


def test_vanished_source_reports_zero_and_unknown(spark):
    history = spark.createDataFrame([
        ("a", dt.date(2025, 1, 2), "A", 5), ("a", dt.date(2025, 1, 9), "A", 7),
        ("b", dt.date(2025, 1, 2), "B", 4),
        ("c", dt.date(2025, 1, 9), "C", 3), ("d", dt.date(2025, 1, 9), "D", 0),
    ], "ds_id string, snapshot_date date, ds_name string, totals bigint").select(
        "ds_id", "snapshot_date", "ds_name", "totals")
    links = spark.createDataFrame([("o", "a", "A", "Repository")], "org_id string, ds_id string, ds_name string, "
                                                                   "ds_type string")
    got = {r.ds_id: r for r in hist.compare_snapshots(history, links).collect()}
    assert (got["a"].latest_total, got["a"].previous_total, got["a"].ds_type) == (7, 5, "Repository")
    assert (got["b"].latest_total, got["b"].ds_name, got["b"].zero_latest) == (0, "Unknown", True)
    assert (got["c"].previous_total, got["c"].ds_type) == (0, "Unknown")
    assert got["d"].zero_latest and not got["a"].zero_latest
    assert {r.previous_date for r in got.values()} == {dt.date(2025, 1, 2)}
    # One date only: no comparison at all.
    assert hist.compare_snapshots(history.filter("snapshot_date = '2025-01-09'"), links).count() == 0


def test_country_elements_may_be_structs_or_text(spark):
    as_text = spark.createDataFrame([("p1", ["NL", "NL", "BE"]), ("p2", None), ("p3", [])],
                                    "product_id string, countries array<string>")
    as_struct = spark.createDataFrame([("p1", [("NL",), ("NL",), ("BE",)]), ("p2", None)],
                                      "product_id string, countries array<struct<code:string>>")
    for products in (as_text, as_struct):
        got = {r.country_code: r.n for r in pub.count_by_country(products).collect()}
        assert got == {"NL": 2, "BE": 1}


def test_na_is_namibia_not_missing(spark, tmp_path):
    sheet = tmp_path / "centroids.tsv"
    # Made-up centroid sheet: NA is a country code, a blank cell stays empty text.
    sheet.write_text("iso2\tiso3\tlon\tlat\tseq\nNA\tNAM\t18.49\t-22.96\t1\n\tZZZ\tx\t1\t2\n")
    raw = read_delimited(spark, str(sheet))
    rows = raw.orderBy("seq").collect()
    assert rows[0].iso2 == "NA" and rows[1].iso2 == ""
    lookup = {r.code: (r.lon, r.lat) for r in pub.centroid_lookup(raw).collect()}
    assert lookup == {"NA": (18.49, -22.96), "NAM": (18.49, -22.96)}


def test_blank_endpoints_have_no_endpoint(spark):
    values = [None, "", "  ", "nan", "NaN", "<NA>", "None", "null", "http://repo.example/oai"]
    df = spark.createDataFrame([(v,) for v in values], "endpoint string")
    got = [r.b for r in df.select(is_blank("endpoint").alias("b")).collect()]
    assert got == [True] * 8 + [False]


REGISTRY = ("seq bigint, full_name_in_english string, university string, organization_name string, "
            "acronym_en string, acronym_agg string, main_grouping string, ror string, ror_link string, "
            "openaire_org_id string, openorg_id string, main_datasource_id string, secondary_datasource_id string")


def test_registry_cleaning_rules(spark):
    from rimon.operators.registry import clean_registry
    # Made-up registry rows: a nameless row, aliases, ROR forms and OpenDOAR ids in the main slot.
    raw = spark.createDataFrame([
        (1, "", " ", "NA ", "", "", "G", "abc", "", "", "", "", ""),
        (2, "  ", "", "", "", "", "G", "", "", "", "", "", ""),
        (3, "", "\tUni B ", "", "UB", "", "G", "", "https://ror.org/0b2/", "", "x-id", "opendoar____::1", " "),
        (4, "Uni C", "", "", "", "", "G", "/0c3/", "", "", "", "opendoar____::1", "s2"),
        (5, "Uni D", "", "", "", "", "G", "ror.org/0d4", "", "", "", "other::1", ""),
    ], REGISTRY)
    got = {r.seq: r for r in clean_registry(raw).collect()}
    assert set(got) == {1, 3, 4, 5}
    assert got[1].org_name == "NA" and got[1].ror == "abc" and got[1].ror_link == "https://ror.org/abc"
    assert got[3].org_name == "Uni B" and got[3].ror == "0b2" and got[3].ror_link == "https://ror.org/0b2/"
    assert (got[3].main_ds_id, got[3].secondary_ds_id) == (None, "opendoar____::1")
    assert got[3].org_id == "x-id"
    assert (got[4].main_ds_id, got[4].secondary_ds_id) == ("opendoar____::1", "s2")
    assert got[4].ror_link == "https://ror.org/0c3"
    assert got[5].ror == "ror.org/0d4" and got[5].ror_link == "https://ror.org/0d4"
    assert (got[5].main_ds_id, got[5].secondary_ds_id) == ("other::1", None)


def test_curated_endpoint_first_nonblank_replaces_existing(spark):
    from rimon.operators.endpoints import apply_curated_endpoints, clean_endpoints
    # Made-up curated sheet: the first row is blank, so the second row's endpoint wins.
    curated = spark.createDataFrame([
        (" ds1 ", "", "Ja", "Nee", "Ja", "Ja", "a@x.example", "", "", 1),
        ("ds1", "['a.example/oai', 'b']", "Ja", "Nee", "Ja", "Ja", "", "", "", 2),
        ("ds1", "b.example", "Ja", "Nee", "Ja", "Ja", "", "", "", 3),
        ("ds2", "[None]", None, None, None, None, None, None, None, 4),
    ], "openaire_datasource_id string, oai_endpoint string, is_geregistreerd string, in_portal string, "
       "wenselijk string, akkoord_centraal_nl_beheer string, admin_email string, contactpersoon string, "
       "contact_persoon_email string, seq bigint")
    links = spark.createDataFrame([("o1", "ds1"), ("o2", "ds1"), ("o1", "ds2"), ("o3", "ds3")],
                                  "org_id string, ds_id string")
    got = {(r.org_id, r.ds_id): (r.endpoint, r.updated)
           for r in apply_curated_endpoints(links, clean_endpoints(curated)).collect()}
    assert got == {("o1", "ds1"): ("https://a.example/oai", True), ("o2", "ds1"): ("https://a.example/oai", True),
                   ("o1", "ds2"): (None, False), ("o3", "ds3"): (None, False)}
