"""Batch jobs. Each takes a session and a source of tables and returns its main result.

Jobs that deliver files also take an ``output`` folder. Without one they write to the session's
scratch space, which lasts until the application ends. The ``*_sql`` modules state the same results
in DuckDB SQL, as an independent check.
"""
