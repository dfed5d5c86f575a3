"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``queries`` applies
the operators to a folder of tables and returns compact digests of their results.
"""
