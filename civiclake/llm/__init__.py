"""Operators that prepare text, vectors and web pages for language-model training.

Each module holds one operator with its own general interface, and a job of
the form ``(spark, table_folder) -> DataFrame`` that applies it to a whole table.
"""
