"""Jobs with side effects: the cleansed store and its runs, archive ingest,
validation runs, models and exports, the hashed raw copy and ad-hoc SQL."""
