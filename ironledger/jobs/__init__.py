"""Ready-made reports: functions of (spark, tables_dir) returning a
DataFrame, each reading the pipeline's tables from a folder of Parquet
datasets. Reports that write use a fresh folder under the session's
checkpoint directory."""
