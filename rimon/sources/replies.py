"""Parsers for stored replies of the scholarly-graph search service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_count_replies(replies: DataFrame, body: str = "body") -> DataFrame:
    """The ``header.numFound`` of each stored count reply as a bigint.

    An absent or non-numeric header gives NULL, never 0, so "no answer" stays
    distinguishable from "nothing found".  Other columns are kept.
    """
    found = F.get_json_object(F.col(body), "$.header.numFound").try_cast("bigint")
    return replies.select(*[c for c in replies.columns if c != body], found.alias("num_found"))
