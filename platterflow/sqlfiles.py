"""Reference SQL kept beside the code it describes.

Some jobs have a plain-SQL statement of their result, written for DuckDB over
the dump tables registered as views under their own names.  The tests run the
statement and the Spark job on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored in ``package``."""
    return files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
