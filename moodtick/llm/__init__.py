"""Jobs that prepare text for training language models.

Each module holds one operator with its own interface on DataFrames, and a thin job of
``(spark, root)`` that applies it to the landed tables with production parameters.
"""
