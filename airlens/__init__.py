"""airlens: an air-quality sensor analytics engine on Spark.

Raw station-day readings (Bronze) are cleaned, scoped, normalized and
deduplicated into Silver, checked for quality, loaded into a reading fact
table with city and pollutant dimensions, and summarized into reporting
marts. Ingest selection, quality checks, analytics and streaming variants
are DataFrame functions over the same tables.
"""

__version__ = "0.1.0"
