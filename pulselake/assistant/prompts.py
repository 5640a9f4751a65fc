"""System prompts for SQL and answer generation. Schemas come from the registry to stay in sync with the tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pulselake.functions.sleep import STAGE_LABELS
from pulselake.functions.time import DAY_MS, HOUR_MS, Period, to_millis
from pulselake.registry import DEFAULT_DATABASE, TABLES, SourceTable

ANSWER_PROMPT = (
    "Someone asked about their own health records, and the rows that answer it follow as JSON. "
    "Reply to them warmly in two to four sentences and fewer than 150 words. "
    "Open with the number that matters most, then point out one pattern. "
    "Use everyday words, and do not mention queries, tables or columns. "
    "If there are no rows, admit that nothing was found and offer a likely reason."
)


def build_sql_prompt(
    tables: Iterable[SourceTable] = TABLES,
    database: str = DEFAULT_DATABASE,
    today: date | None = None,
) -> str:
    """Build the Spark SQL generation prompt for ``tables``, covering schemas, time columns, units and date rules."""
    periods = {
        "this week": Period.this_week(today),
        "last week": Period.last_week(today),
        "this month": Period.this_month(today),
    }
    rules = [
        "Write one read-only Spark SQL query and nothing else: no prose, no Markdown.",
        "The tables hold many people. Always return subject_id, and include it in every join and grouping.",
        "Add no LIMIT; each person's rows are capped afterwards. Use ORDER BY to put the important rows first.",
        "Times are Unix milliseconds. The UTC day of a row is DATE(TIMESTAMP_MILLIS(<the table's time column>)).",
        "Filter on the bare time column with bounds in milliseconds, so that older data need not be read.",
        f"A length in hours is (<end> - <start>) / {HOUR_MS}.",
        *(
            f"'{name}' runs from DATE '{period.first_day}' through DATE '{period.last_day}'. Filter it as "
            f"<time column> BETWEEN {to_millis(period.first_day)} AND {to_millis(period.last_day) + DAY_MS - 1}."
            for name, period in periods.items()
        ),
        f"Sleep stage_type codes: {', '.join(f'{code} is {label}' for code, label in STAGE_LABELS.items())}.",
        "Name subqueries in a WITH clause rather than nesting them.",
    ]
    return "\n".join(
        [
            "Translate the user's question about health records into SQL. These are the only tables and columns:",
            *(_describe_table(table, database) for table in tables),
            "Rules:",
            *(f"- {rule}" for rule in rules),
        ]
    )


def _describe_table(table: SourceTable, database: str) -> str:
    details = [table.about]
    if table.time:
        details.append(f"its time column is {table.time}")
    if table.parent:
        details.append(f"parent_key is the row_id of {table.parent}")
    return f"- {database}.{table.name}({table.schema}): {'; '.join(details)}."
