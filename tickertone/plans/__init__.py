"""Spark jobs. Each takes a SparkSession and the input data directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir`` and write to named subdirectories of it. If it is omitted, they use a
new directory under ``spark.checkpoint.dir``.
"""
