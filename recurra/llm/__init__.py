"""Operations that prepare text corpora for training language models.

Every module holds one operation with a general interface over DataFrames and
a ``*_job(spark, base_dir)`` function that applies it to the ``documents``
table stored under a folder. Nothing outside this package imports it.
"""
