"""End-to-end jobs over the census tables.

Each public function named for a job takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` and returns a DataFrame.  Jobs that write
output put it under :func:`kcloak.plans.workspace.job_folder`.
"""
