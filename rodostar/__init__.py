"""Spark-native batch analytics for federal-highway road-incident records.

The package takes person-level accident records from landed yearly files
through a validated, typed "trusted" table and a star schema, and answers
the dashboard, report and data-quality questions asked of them.  Every job
is a DataFrame plan: cleansing is one projection, the mart is a handful of
joins and aggregations, and the profiling rules are evaluated together in
single aggregations so that each pass over the raw records is shared.
"""

__version__ = "0.1.0"
