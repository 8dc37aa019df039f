"""Access to the SQL files kept beside the jobs they state results for.

Each ``<query>.sql`` file is plain DuckDB SQL over the input tables registered as views
under their table names; the tests run it and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()
