"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a thin job
``(spark, data_dir)`` that applies it to a whole table.  Nothing else in the
library imports this package.
"""
