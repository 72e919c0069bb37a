"""The reports: each is a ``DataFrame -> DataFrame`` function over entries.

Every module also offers ``*_job(spark, base_dir)`` functions that read the
tables from ``base_dir`` and run one report over them.
"""
