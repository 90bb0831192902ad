"""Ready-to-run jobs over the stored tables, one per query, plus the writers.

Every job takes a session and the folder holding the stored tables and returns
a lazy DataFrame: ``incidence``, ``diagnostics``, ``forecast`` and ``ingest``
hold the jobs, ``views`` registers the derived relations for SQL, and
``loading`` performs the idempotent appends. ``sql/`` states in DuckDB SQL what
many of the jobs return; the tests compare the two.
"""
