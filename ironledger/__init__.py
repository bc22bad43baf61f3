"""ironledger: turn repeated full snapshots of a results dataset into a clean,
auditable table on Spark.

Modules:
  sources    - readers for landed tables, raw snapshots, CSV lines and ZIP archives
  functions  - column expressions (row hash, payload JSON, validation rules, time text)
  operators  - DataFrame -> DataFrame building blocks (snapshots, events, validation, profiles)
  plans      - jobs with side effects: the cleansed store, cleanse and ingest runs, models
  streaming  - Structured Streaming versions of the ingest, cleanse and notice jobs
  jobs       - ready-made reports over a folder of tables, one function per report
"""
