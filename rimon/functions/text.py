"""Text cleaning, parsing and labelling expressions.

"Trim" here always means removing leading and trailing Unicode whitespace
(tabs, newlines, no-break spaces, ...), not only the space character that
Spark's ``trim`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Leading or trailing runs of Unicode whitespace.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# Texts that a spreadsheet or a dataframe library writes for a missing value.
MISSING_TOKENS = ("", "nan", "<na>", "none", "null")
# The four product types counted per organisation and per source, in report order.
PRODUCT_TYPES = (
    ("publications", "publication"),
    ("research_data", "dataset"),
    ("research_software", "software"),
    ("other_products", "other"),
)
ELLIPSIS = "…"


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_text(col: ColumnOrName) -> Column:
    """Cast to text and trim Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(_c(col).cast("string"), EDGE_WHITESPACE, "")


def null_if_empty(expr: Column) -> Column:
    """``expr``, or NULL when it is the empty string.

    Written so that ``expr`` occurs once: nested cleaning steps then stay
    linear in size even after the optimizer inlines them into pushed filters.
    """
    return F.get(F.array_remove(F.array(expr), F.lit("")), 0)


def nonblank(col: ColumnOrName) -> Column:
    """The trimmed value, or NULL when it is NULL or empty after trimming."""
    return null_if_empty(strip_text(col))


def blank_to_null(col: ColumnOrName) -> Column:
    """The value unchanged, or NULL when it is blank after trimming."""
    c = _c(col)
    return F.when(strip_text(c) != "", c)


def first_nonblank(*cols: ColumnOrName) -> Column:
    """First non-blank trimmed value per row among ``cols``, else NULL."""
    return F.coalesce(*[nonblank(c) for c in cols])


def is_blank(col: ColumnOrName) -> Column:
    """True for NULL and for the usual missing-value spellings."""
    c = _c(col)
    return c.isNull() | F.lower(strip_text(c)).isin(*MISSING_TOKENS)


def ror_id(col: ColumnOrName) -> Column:
    """Bare ROR id: the last path segment of an http(s) link, else the trimmed value."""
    last_segment = F.regexp_replace(nonblank(col), r"^(?=http)(?:.*?/)?([^/]+)/*$", "$1")
    return null_if_empty(last_segment)


def ror_link(col: ColumnOrName) -> Column:
    """Full ROR URL from a link, a ``ror.org/..`` text or a bare id; NULL if nothing is left.

    Values starting with ``http`` are kept, ``ror.org..`` gains ``https://``,
    anything else loses its outer slashes and gains ``https://ror.org/``.
    """
    t = F.regexp_replace(nonblank(col), r"^(?=ror\.org)", "https://")
    t = F.regexp_replace(t, r"^(?!http)/*([^/].*?)/*$", "https://ror.org/$1")
    return null_if_empty(F.regexp_replace(t, r"^/+$", ""))


def truncate_label(col: ColumnOrName, width: int = 40) -> Column:
    """Text longer than ``width`` becomes its first ``width - 1`` characters and an ellipsis."""
    c = _c(col)
    return F.when(F.length(c) > width,
                  F.concat(F.substring(c, 1, width - 1), F.lit(ELLIPSIS))).otherwise(c)


def entity_link(col: ColumnOrName, base_url: str) -> Column:
    """Portal link for an id; NULL id gives NULL."""
    return F.concat(F.lit(base_url), _c(col))


def to_count(col: ColumnOrName) -> Column:
    """Lenient count: decimal text truncated toward zero; other text gives NULL."""
    text = _c(col).cast("string")
    plain = r"^\s*([+-]?)(\d*)(?:\.\d*)?\s*$"
    # A cast rounds, so the digits before the point are taken as they stand; the cast still reads 1e3 and refuses "-".
    whole = F.concat(F.regexp_extract(text, plain, 1), F.lit("0"), F.regexp_extract(text, plain, 2)).try_cast("bigint")
    number = text.try_cast("decimal(38,6)")
    return F.when(number.isNotNull(), F.when(text.rlike(plain), whole).otherwise(number.try_cast("bigint")))


def to_iso_date(col: ColumnOrName) -> Column:
    """Strict ``yyyy-mm-dd`` date; any other text or an impossible date gives NULL."""
    c = _c(col).cast("string")
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), c.try_cast("date"))


def utc_date(col: ColumnOrName) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(col)) / 86_400).cast("int"))


def row_total(*cols: ColumnOrName) -> Column:
    """Sum of the columns with NULL counted as 0."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(_c(c), F.lit(0))
    return total


def product_type_key(col: ColumnOrName = "product_type") -> Column:
    """Product type trimmed and lower-cased, as used for per-type counting."""
    return F.lower(strip_text(col))


def is_indexed(col: ColumnOrName) -> Column:
    """Compatibility text meaning the source is already harvested by the aggregator."""
    low = F.lower(_c(col))
    hit = (low.contains("openaire") | low.contains("collected from a compatible aggregator")) \
        & ~low.contains("not yet")
    return F.coalesce(hit, F.lit(False))


def is_compatible(col: ColumnOrName) -> Column:
    """Dashboard rule: compatibility text mentions OpenAIRE or compatible (case-sensitive)."""
    c = _c(col)
    return F.coalesce(c.contains("OpenAIRE") | c.contains("compatible"), F.lit(False))


def source_classes(col: ColumnOrName) -> dict[str, Column]:
    """Three overlapping source-type classes used by the coverage summary."""
    low = F.lower(_c(col))
    return {
        "is_cris": F.coalesce(low.contains("cris"), F.lit(False)),
        "is_literature": F.coalesce(low.contains("literature") | low.contains("institutional"),
                                    F.lit(False)),
        "is_data": F.coalesce(low.contains("data repository"), F.lit(False)),
    }
