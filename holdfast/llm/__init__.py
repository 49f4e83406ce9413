"""Operators that turn a raw text corpus into training data for language models.

Spark partitions and shuffles the data; inside a task, NumPy processes one bounded batch at a time.
"""
