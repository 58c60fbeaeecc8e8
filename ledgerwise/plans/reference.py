"""Reference SQL for the ready-made runs, one ``sql/<run>.sql`` file each.

Each file states in plain SQL (DuckDB dialect, the detail tables as views
under their own names) what the run of the same name in ``catalog`` returns.
They are written in a different shape from the Spark plans: the backfill as a
day-by-day recursive query, form 101 as separate aggregates per measure.
``{balance_backfill}`` or ``{form_101}`` in a file stands for that run's SQL.
"""

from __future__ import annotations

from importlib import resources

# Runs whose result is the same as another run's.
SAME_RESULT = {
    "month_close": "form_101",
    "export_form_101": "form_101",
    "import_form_101": "form_101",
}


def reference_sql() -> dict[str, str]:
    """Run name -> reference SQL text."""
    folder = resources.files("ledgerwise.plans").joinpath("sql")
    out = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    for name, text in out.items():
        out[name] = text.replace("{balance_backfill}", out["balance_backfill"]).replace("{form_101}", out["form_101"])
    for name, same in SAME_RESULT.items():
        out[name] = out[same]
    return dict(sorted(out.items()))
