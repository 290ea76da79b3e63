"""Preparation of language-model training data as Spark jobs.

One module per operation; ``queries`` applies each of them to a folder of tables.
"""
