"""Operators that prepare text corpora for training language models.

Each module holds one operator and a job of ``(spark, tables_dir)`` that
applies it to a whole table. Operators select the columns they name, so extra
columns of any name are ignored or passed through unchanged. Null texts count
as empty unless a docstring says otherwise, and an empty table gives an empty
result with the same columns.
"""
