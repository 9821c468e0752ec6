"""Ids in the monitoring tables that point to nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimon.functions.text import nonblank

#: By table, what each column that holds ids of another table refers to.
REFERENCES = {
    "org_registry": {"openaire_org_id": "org", "openorg_id": "org", "main_datasource_id": "source", "secondary_datasource_id": "source"},
    "org_crosswalk": {"org_id": "org"},
    "source_pages": {"org_id": "org"},
    "curated_sources": {"openaire_datasource_id": "source"},
    "snapshot_log": {"ds_id": "source"},
    "products": {"org_ids": "org", "source_ids": "source"},
    "projects": {"org_ids": "org", "source_ids": "source"},
    "product_projects": {"product_id": "product", "project_id": "project"},
}


def referring_ids(table: DataFrame, name: str) -> DataFrame:
    """``(table_name, column_name, target, id, n)``: how many rows of the table hold each id; blank ones are left out.

    All of a table's columns are read in one pass, and a frequent id is summed up before it is shuffled.
    """
    def ids(column: str):
        held = F.col(column) if table.schema[column].dataType.typeName() == "array" else F.array(column)
        return F.array_distinct(F.transform(held, lambda value: nonblank(value)))

    columns = [F.struct(F.lit(column).alias("column_name"), F.lit(target).alias("target"), ids(column).alias("ids"))
               for column, target in REFERENCES[name].items()]
    rows = table.select(F.inline(F.array(*columns))).select("column_name", "target", F.explode("ids").alias("id"))
    return (rows.filter(F.col("id").isNotNull()).groupBy("column_name", "target", "id").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("table_name"), "column_name", "target", "id", "n"))


def broken_references(tables: dict[str, DataFrame], targets: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, id, n)`` for every id that its target lacks, with the number of rows that hold it.

    ``tables`` has the tables of :data:`REFERENCES`, and ``targets`` a column of ids for each kind of
    target.  Ids are compared trimmed; case matters.
    """
    held = reduce(DataFrame.union, (referring_ids(table, name) for name, table in tables.items()))
    known = reduce(DataFrame.union, (ids.select(F.lit(kind).alias("target"), nonblank(ids.columns[0]).alias("id")) for kind, ids in targets.items()))
    return held.join(known, ["target", "id"], "left_anti").select("table_name", "column_name", "id", "n")
