"""Ready-to-run jobs.

Each job takes a SparkSession and a directory containing the input tables as ``<table>.parquet``,
and returns a DataFrame. ``sql/`` contains reference SQL for the jobs that produce exact results.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Report, upsert and streaming jobs can resume in an existing output
directory; all other jobs fail rather than overwrite a table.
"""
