"""Health analytics implemented as DataFrame transformations.

Metrics are computed per ``subject_id`` using UTC days. Unless documented otherwise, a record is assigned to its start
date, and duplicate or overlapping records are all counted. A ``records`` argument is a union of several source
tables, identified by a ``table_name`` column.

Windows spanning a whole subject only run on daily aggregates, so partition size is bounded by the number of days.
"""
