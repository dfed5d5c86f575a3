"""Catalogue analytics on Spark.

Turns a raw music-release catalogue dump (releases, their credits, tags,
labels, formats, tracks and videos, plus artists) into first-edition
catalogue tables, per-artist rollups, a flat release fact table, label
profiles and label clusters.  Every step is a function from DataFrames to a
DataFrame so Catalyst plans the whole job; ``platterflow.jobs`` wires the
steps to a folder of Parquet tables.
"""

__version__ = "0.1.0"
