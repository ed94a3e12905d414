"""Named jobs over the study's three input tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` reading
``victim_rows``, ``case_reports`` and ``school_years`` from ``data_dir``.
"""
