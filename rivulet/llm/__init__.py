"""Operators for preparing language-model training data, on Spark DataFrames.

Each module holds one operator; :mod:`rivulet.llm.queries` applies them to a
folder of stored tables (``documents``, ``benchmark``, ``pages``).
"""
