"""aulaspark: school-violence and dropout panel analytics on Spark.

The package turns raw case records (victims sheet, complaints sheet) and a
yearly school registry into a school-by-year panel, derives treatment timing,
and fits descriptive statistics, least-squares models and a fixed-effects
event study with clustered standard errors.  Every step is a DataFrame plan;
only matrices sized by the number of model terms ever reach the driver.

Layout:

* ``functions``  Column -> Column expressions (text folding, recodes, periods).
* ``operators``  DataFrame -> DataFrame building blocks (linking, counting,
  windows, validation, regression).
* ``plans``      Named jobs over the three input tables, each ``(spark, data_dir)``.
* ``sources``    Table, delimited-text and workbook readers and writers.
* ``streaming``  Incremental jobs over victim rows as the case system loads them.
"""

__version__ = "0.1.0"
