"""Jobs that prepare text, page and vector corpora for training language models.

Nothing outside this package imports it.  Each module holds one operator:
a ``DataFrame -> DataFrame`` function with its own parameters, and a thin job
``name(spark, source_dir)`` that applies it to a whole table.
"""
