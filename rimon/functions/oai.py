"""OAI-PMH ``ListMetadataFormats`` reply parsing and format-support flags.

Reply bodies are read by an Arrow function around the standard XML parser, which
returns only the elements that matter: Spark's ``xpath`` functions fail the whole job on one malformed body
and do not resolve namespaces, while ``from_xml`` ignores namespaces and
cannot tell a malformed document from a valid one.  The parse keeps every
protocol rule: well-formedness, the OAI 2.0 namespace and any nesting depth.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rimon.functions.text import ColumnOrName, _c, strip_text

OAI_NAMESPACE = "http://www.openarchives.org/OAI/2.0/"
XML_PARSE_ERROR = "XML parse error"
NO_PREFIXES = "No metadataPrefix elements returned"

# Metadata formats reported per source: flag column -> prefixes that count as support.
FORMAT_ALIASES = {
    "detected_support_nl_didl": ("nl_didl",),
    "detected_support_oai_dc": ("oai_dc",),
    "detected_support_oai_openaire": ("oai_openaire",),
    "detected_support_rioxx": ("rioxx", "rioxxv2"),
    "detected_support_oai_cerif_openaire": ("cerif_openaire", "oai_cerif_openaire"),
    "detected_support_openaire_data": ("oai_datacite", "datacite", "oai_openaire_data",
                                       "openaire_data"),
}
# Short format names used in per-type reports, in the order of FORMAT_ALIASES.
FORMAT_NAMES = {
    "detected_support_nl_didl": "nl_didl",
    "detected_support_oai_dc": "oai_dc",
    "detected_support_oai_openaire": "oai_openaire",
    "detected_support_rioxx": "rioxx",
    "detected_support_oai_cerif_openaire": "cerif",
    "detected_support_openaire_data": "openaire_data",
}

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a reply holds of the two OAI elements that matter here; NULL if it isn't well-formed XML.
ELEMENTS_TYPE = StructType([
    StructField("prefixes", ArrayType(StringType())),
    StructField("errors", ArrayType(StructType([StructField("code", StringType()), StructField("text", StringType())])))])


class _Elements:
    """Parser target that keeps the leading text of metadataPrefix and error elements and builds no tree."""

    def __init__(self) -> None:
        self.found: dict[str, list] = {"metadataPrefix": [], "error": []}
        self.depth, self.into = 0, None

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        space, _, name = tag.rpartition("}")
        self.into = None
        if self.depth and space == "{" + OAI_NAMESPACE and name in self.found:
            self.into = {"code": attributes.get("code"), "text": ""}
            self.found[name].append(self.into)
        self.depth += 1

    def data(self, text: str) -> None:
        if self.into:
            self.into["text"] += text

    def end(self, tag: str) -> None:
        self.depth -= 1
        self.into = None

    def close(self) -> dict[str, list]:
        return {"prefixes": [e["text"] for e in self.found["metadataPrefix"]], "errors": self.found["error"]}


def _elements(body: str | None) -> dict[str, list] | None:
    parser = ET.XMLParser(target=_Elements())
    try:
        parser.feed(body or "")
        return parser.close()
    except ET.ParseError:
        return None


@F.arrow_udf(ELEMENTS_TYPE)
def _reply_elements(bodies: pa.Array) -> pa.Array:
    error = pa.struct([("code", pa.string()), ("text", pa.string())])
    kind = pa.struct([("prefixes", pa.list_(pa.string())), ("errors", pa.list_(error))])
    return pa.array([_elements(body) for body in bodies.to_pylist()], kind)


def parse_formats(body: ColumnOrName) -> Column:
    """``struct<prefixes, error>`` for a reply body column; both are NULL for a NULL body.

    Prefixes are trimmed, lower-cased and not blank.  Without any, ``error`` has
    the reply's own errors as ``code: text``, or says what is wrong.
    """
    found = _reply_elements(_c(body))
    prefixes = F.filter(F.transform(found["prefixes"], lambda p: F.lower(strip_text(p))), lambda p: p != "")
    errors = F.transform(found["errors"], lambda e: F.concat(F.coalesce(e["code"], F.lit("error")), F.lit(": "), strip_text(e["text"])))
    error = (F.when(_c(body).isNull() | (F.size(prefixes) > 0), F.lit(None))
              .when(found.isNull(), XML_PARSE_ERROR)
              .when(F.size(errors) > 0, F.array_join(errors, "; "))
              .otherwise(NO_PREFIXES))
    return F.struct(F.when(F.size(prefixes) > 0, prefixes).alias("prefixes"), error.alias("error"))


def format_flags(prefixes: ColumnOrName) -> dict[str, Column]:
    """The six support flags: true when any prefix is in the format's alias set."""
    p = _c(prefixes)
    return {
        name: F.coalesce(F.arrays_overlap(p, F.array(*[F.lit(a) for a in aliases])), F.lit(False))
        for name, aliases in FORMAT_ALIASES.items()
    }


def prefix_list(prefixes: ColumnOrName) -> Column:
    """Sorted distinct prefixes joined by ``, ``; NULL when there are none."""
    p = F.array_sort(F.array_distinct(_c(prefixes)))
    return F.when(F.size(p) > 0, F.array_join(p, ", "))
