"""End-to-end jobs. Each public job takes ``(spark, tables_dir)`` — the folder holding
the landed tables — and returns a DataFrame; jobs that save data write below the
session's shared folder or below paths given as arguments."""
