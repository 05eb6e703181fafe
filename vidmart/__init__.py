"""vidmart: video-platform metadata analytics on Spark.

Landed API responses are flattened into video and channel tables, loaded with
insert-if-new and newer-wins merges, cleaned and enriched, and rolled up into
daily channel and category marts and a feed of recent viral videos, with
data-quality checks, retention and export.

Layout:
  sources/    readers for stored tables, landed JSON pages and the category CSV
  functions/  column expressions (durations, ratios, topics, category flags, text rules)
  operators/  DataFrame -> DataFrame building blocks (models, merges, checks, reports)
  sinks/      table upkeep: append-only video store, snapshot tables, CSV export
  plans/      whole jobs taking (spark, data_dir): builds, loads and reports
  streaming/  the loads and marts as restartable Structured Streaming jobs
  cli         ``python -m vidmart.cli JOB DATA_DIR`` runs a batch job by name
"""

__version__ = "0.1.0"
