"""seagrid: catalog, lineage, ingest, time-series, log-mining and L3 gridding jobs on Spark."""
