"""Data sources and sinks: input tables, landing folders and tables maintained by jobs."""
