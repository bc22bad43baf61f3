"""DataFrame -> DataFrame building blocks: snapshot analytics, ingest and
process logs, event-driven loads, the cleanse steps, validation of rows and
landed files, the profiler and storage notices. Nothing here writes."""
