"""Preparation of language-model training text: filters, de-duplication, extraction, encoding.

Every operator is a module with a general interface over DataFrames; ``queries`` applies each
one to a folder of delivered tables.
"""
