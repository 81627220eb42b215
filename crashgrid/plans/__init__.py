"""End-to-end jobs.  Each public function takes ``(spark, source_dir)`` — the folder
holding the input tables — and returns the job's result as a DataFrame."""
