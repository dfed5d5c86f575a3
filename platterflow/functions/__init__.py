"""Column expressions: text cleaning, duration parsing and list helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""
