"""Multi-step jobs: ingest, medallion refresh, incremental loads and scorecards."""
