"""``DataFrame -> DataFrame`` steps of the ingest, the loader and the monitor."""
