"""strata: a medallion pipeline for marketplace sales on Spark DataFrames.

Raw extracts land as typed bronze tables, are curated into silver tables and
aggregated into a gold table of daily revenue per customer state that is
kept current by replayable incremental upserts and maintained by compaction,
Z-order clustering and file expiry.
"""
