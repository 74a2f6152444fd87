"""End-to-end jobs that read input, apply operators and write any persistent output.

Jobs over the archive's tables take ``(spark, data_dir)`` and return a DataFrame. Jobs that write results
also take ``output_path``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
