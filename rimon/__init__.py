"""rimon: research-information monitoring on Apache Spark.

Cleans and links organisation registries, counts research products by
affiliation and by collecting source, keeps and compares dated snapshots,
audits OAI-PMH harvesting endpoints from captured replies, computes dashboard
KPIs, analyses nested publication records and folds a goal/target/indicator
taxonomy.  Every job is a composition of DataFrame operations; see the
sub-packages:

* ``rimon.functions``  - Column expressions (text cleaning, URLs, OAI, JSON)
* ``rimon.sources``    - readers, stored-reply parsers and sinks
* ``rimon.operators``  - DataFrame -> DataFrame building blocks per domain
* ``rimon.plans``      - end-to-end jobs that read a table folder
* ``rimon.streaming``  - Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
