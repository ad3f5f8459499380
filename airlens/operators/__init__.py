"""DataFrame-to-DataFrame operators: scope, cleansing, ingest, marts, checks, analytics."""
