"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is a DuckDB statement over the input tables
registered as views under their names; it gives the job's rows in its own,
independent formulation and is used to test the Spark job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def statements() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
