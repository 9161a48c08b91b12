"""pulseframe: public-health surveillance analytics on Apache Spark.

The library turns landed public-health feeds (weekly wastewater viral loads,
emergency-department wait pages and readings, school case and outbreak
catalogue records, lab tests and age-group case counts) into clean,
deduplicated tables and the reports built on them.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans the whole chain;
jobs that write (loads, maintenance rewrites, publishing, streams) keep their
tables as versioned directories and switch versions only after a write
commits.
"""

__version__ = "0.1.0"
