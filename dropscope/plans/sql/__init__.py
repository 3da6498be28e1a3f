"""Reference SQL: plain statements over the sales feed's tables stating what a job returns.

Each ``<query>.sql`` file is one statement over views named after the tables
(``pos_transactions``, ``outlets``, ``catalog``). The tests run them in an
embedded SQL engine on small inputs and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
