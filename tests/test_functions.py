"""Edge cases of the Column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rimon.functions import text, urls
from rimon.functions.oai import NO_PREFIXES, XML_PARSE_ERROR, parse_formats


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ror_forms(spark):
    values = ["/abc/", "ror.org/abc", "http://x", "///", None, "https://ror.org/abc/", " 0abc\t", "NA"]
    assert one(spark, text.ror_link, values) == [
        "https://ror.org/abc", "https://ror.org/abc", "http://x", None, None, "https://ror.org/abc/",
        "https://ror.org/0abc", "https://ror.org/NA"]
    assert one(spark, text.ror_id, values) == [
        "/abc/", "ror.org/abc", "x", "///", None, "abc", "0abc", "NA"]


def test_trim_is_unicode_aware(spark):
    assert one(spark, text.strip_text, ["\t a  ", " \n", None]) == ["a", "", None]
    assert one(spark, text.nonblank, ["\t a  ", " \n", None]) == ["a", None, None]


def test_truncate_label(spark):
    assert one(spark, text.truncate_label, ["x" * 40, "y" * 41]) == ["x" * 40, "y" * 39 + "…"]


def test_lenient_counts_and_dates(spark):
    assert one(spark, text.to_count, ["12.0", "", "n/a", "NaN", "-", "7", "-3.9"]) == [12, None, None, None, None, 7, -3]
    assert one(spark, text.to_iso_date, ["2025-01-02", "13-02-2025", "2025-02-30", "", "2025-1-2"]) == [
        __import__("datetime").date(2025, 1, 2), None, None, None, None]


def test_blank_and_compatibility_rules(spark):
    assert one(spark, text.is_blank, [None, " ", "nan", "<NA>", "None", "null", "x"]) == [
        True, True, True, True, True, True, False]
    values = ["OpenAIRE 3.0", "openaire basic", "not compatible", "Not yet OpenAIRE", None]
    assert one(spark, text.is_indexed, values) == [True, True, False, False, False]
    assert one(spark, text.is_compatible, values) == [True, False, True, True, False]


@pytest.mark.parametrize("raw,expected", [
    ("['a.org/oai', 'b']", "https://a.org/oai"), ("[a.org/oai]", "https://a.org/oai"),
    ('"a.org/oai"', "https://a.org/oai"), ("//a.org/oai", "https://a.org/oai"), ("[]", None), ("[None]", None),
    ("ftp://a", "https://ftp://a"), ("", None), (None, None), ("  repo.x/oai  ", "https://repo.x/oai"),
    ("['a',]", "https://a"), ("[ abc ]", "https://abc"), ("http://a", "http://a"),
])
def test_clean_endpoint(spark, raw, expected):
    assert one(spark, urls.clean_endpoint, [raw]) == [expected]


def test_candidates_and_request_urls(spark):
    got = one(spark, urls.endpoint_candidates, ["http://a", "https://a", "a.org", ""])
    assert got == [["http://a", "https://a"], ["https://a"], ["https://a.org", "http://a.org"], []]
    assert one(spark, urls.request_url, ["u", "u?", "u?x=1", "u&"]) == [
        "u?verb=ListMetadataFormats", "u?verb=ListMetadataFormats", "u?x=1&verb=ListMetadataFormats",
        "u&verb=ListMetadataFormats"]


OAI = 'xmlns="http://www.openarchives.org/OAI/2.0/"'


def test_reply_parsing_rules(spark):
    ok = f"<OAI-PMH {OAI}><ListMetadataFormats><metadataFormat><metadataPrefix> OAI_DC </metadataPrefix>" \
         "</metadataFormat><metadataFormat><metadataPrefix>oai_dc</metadataPrefix></metadataFormat>" \
         "</ListMetadataFormats></OAI-PMH>"
    bodies = {
        ok: (["oai_dc", "oai_dc"], None),
        f'<OAI-PMH {OAI}><error code="badVerb">no</error></OAI-PMH>': (None, "badVerb: no"),
        f"<OAI-PMH {OAI}><error>no</error><error code='x'> a </error></OAI-PMH>": (None, "error: no; x: a"),
        "<OAI-PMH><metadataPrefix>x</metadataPrefix></OAI-PMH>": (None, NO_PREFIXES),
        f"<metadataPrefix {OAI}>x</metadataPrefix>": (None, NO_PREFIXES),
        f"<OAI-PMH {OAI}><metadataPrefix> </metadataPrefix></OAI-PMH>": (None, NO_PREFIXES),
        f"<OAI-PMH {OAI}><ListMetadata": (None, XML_PARSE_ERROR),
        "<html><body>Error</body></html>": (None, NO_PREFIXES),
        "": (None, XML_PARSE_ERROR),
        None: (None, None),
    }
    got = [tuple(r) for r in one(spark, parse_formats, list(bodies))]
    assert got == list(bodies.values())


def test_counts_are_truncated_and_dates_read_strictly(spark):
    counts = ["0.9999999", "-0.9999999", "12.0", ".5", "1e3", " 7 ", "-", "", "NaN", "n/a", None]
    assert one(spark, text.to_count, counts) == [0, 0, 12, 0, 1000, 7, None, None, None, None, None]
    dates = ["2025-01-02", "2025-01-02\n", "2025", "2025-02-30", " 2025-01-02", None]
    assert one(spark, text.to_iso_date, dates) == [dt.date(2025, 1, 2), None, None, None, None, None]
