"""arthrolink: cleaning, code tagging, linkage and outcome reporting for joint-replacement cohorts on Spark.

Hospital episodes, a joint-replacement registry, death registrations and patient questionnaires are
cleaned, tagged with clinical code groups, chained into stays, linked by patient and date window,
and summarised into outcome tables.  Every step is a lazy DataFrame-to-DataFrame function built from
Spark SQL joins, windows and aggregates, so the same code runs on a laptop or a cluster.

Subpackages
-----------
functions  column expressions: null-safe logic, sentinel cleaning, domain derivations, intervals
operators  generic DataFrame operators: range joins, first-per-group, islands, code tagging,
           summaries, survival
sources    reading source tables, declared schemas, staged writes, CSV export, yearly reloads
plans      the domain jobs: episodes, registry, deaths, questionnaires, linkage, outcomes
streaming  incremental ingestion of newly delivered yearly extracts
jobs       one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
