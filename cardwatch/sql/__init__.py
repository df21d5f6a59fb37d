"""DuckDB statements that state, independently of the Spark code, what the jobs return.

``run_inputs.sql`` defines the shared steps (accepted deliveries, facts,
blacklist, the folded terminal history, hits, ledger and report) as common
table expressions; each other file is the tail of one statement over them.
They are used to test the jobs over the same input tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The judged window: the review fortnight of the deliveries, or the day of the
# latest stored transaction (the window of a run without a request).
REVIEW_WINDOW = "TIMESTAMP '2024-05-01 00:00:00' AS w_start, TIMESTAMP '2024-05-15 00:00:00' AS w_end"
LAST_DAY_WINDOW = ("CAST(CAST(max(trans_date) AS DATE) AS TIMESTAMP) AS w_start, "
                   "CAST(CAST(max(trans_date) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS w_end FROM facts")
# Request 1 of the report requests, [2024-05-01, 2024-05-20), capped at the day after the last transaction.
FIRST_REQUEST_WINDOW = ("TIMESTAMP '2024-05-01 00:00:00' AS w_start, least(TIMESTAMP '2024-05-20 00:00:00', "
                        "CAST(CAST(max(trans_date) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY) AS w_end FROM facts")
WINDOWS = {"daily_batch_report": LAST_DAY_WINDOW, "refreshed_report": FIRST_REQUEST_WINDOW}


def statement(name: str) -> str:
    """The full DuckDB statement computing the result of the job ``name``."""
    prelude = (_HERE / "run_inputs.sql").read_text()
    tail = (_HERE / f"{name}.sql").read_text().strip()
    head = "\n".join(line for line in prelude.splitlines() if not line.startswith("--"))
    head = head.replace("__WINDOW__", WINDOWS.get(name, REVIEW_WINDOW))
    return f"WITH RECURSIVE\n{head}\n{tail}"


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "run_inputs")
