"""Harvesting endpoint normalisation and OAI-PMH request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimon.functions.text import ColumnOrName, _c, null_if_empty, strip_text

# One element of a Python list literal: a quoted text, None, or a number.
_ITEM = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|None|[-+]?\d+(?:\.\d+)?)"""
# A whole list literal; the groups capture the first item's text (quotes removed).
_LIST = (r"""^\[\s*(?:'((?:[^'\\]|\\.)*)'|"((?:[^"\\]|\\.)*)"|None|([-+]?\d+(?:\.\d+)?))"""
         rf"(?:\s*,\s*{_ITEM})*\s*,?\s*\]$|^\[\s*\]$")
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
LIST_METADATA_FORMATS = "ListMetadataFormats"


def clean_endpoint(col: ColumnOrName) -> Column:
    """One endpoint URL from a hand-entered cell, or NULL.

    A bracketed list literal gives its first item (``None`` or an empty list
    give nothing); brackets around anything else are dropped.  The value is
    then trimmed and surrounding quotes and brackets removed; ``//host`` gains
    ``https:`` and a value without a lower-case ``http://`` or ``https://``
    gains ``https://``.  Each step rewrites the previous one once, so the
    expression stays linear in size.
    """
    t = strip_text(_c(col))
    t = F.regexp_replace(t, _LIST, "$1$2$3")
    t = F.regexp_replace(t, r"^\[+(.*?)\]+$", "$1")
    t = F.regexp_replace(strip_text(t), r"""^["'\[\]]+|["'\[\]]+$""", "")
    t = F.regexp_replace(null_if_empty(t), "^//", "https://")
    return F.regexp_replace(t, "^(?!https?://)", "https://")


def endpoint_candidates(col: ColumnOrName) -> Column:
    """Ordered distinct URLs to try for a trimmed endpoint.

    ``http://`` gives itself then the ``https://`` form; any other scheme gives
    itself; no scheme gives the ``https://`` then the ``http://`` form; blank
    gives an empty array.
    """
    raw = _c(col)
    scheme = F.lower(F.regexp_extract(raw, _SCHEME, 1))
    cands = (F.when(raw.isNull() | (raw == ""), F.array().cast("array<string>"))
             .when(scheme == "http", F.array(raw, F.regexp_replace(raw, "^http://", "https://")))
             .when(scheme != "", F.array(raw))
             .otherwise(F.array(F.concat(F.lit("https://"), raw), F.concat(F.lit("http://"), raw))))
    return F.array_distinct(cands)


def request_url(col: ColumnOrName, verb: str = LIST_METADATA_FORMATS) -> Column:
    """Append ``verb=...`` after a trailing ``?``/``&``, else with ``&`` or ``?``."""
    c = _c(col)
    q = F.lit(f"verb={verb}")
    return (F.when(c.endswith("?") | c.endswith("&"), F.concat(c, q))
            .when(c.contains("?"), F.concat(c, F.lit("&"), q))
            .otherwise(F.concat(c, F.lit("?"), q)))
