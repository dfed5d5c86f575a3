"""Reading and writing catalogue tables: dump scans, CSV ingest, saved stages."""
