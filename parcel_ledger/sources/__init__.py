"""Target folder layout, and jobs that ingest data from saved files, a remote database and the tracking service."""
