"""Ready-made jobs and reports, each a function of a session and a data folder.

A data folder holds the registry tables that :mod:`firmlake.sources.tables` describes. Reports can
be given a lake instead. A query that stores something does so in a fresh scratch folder, and
returns what it reads back from there.

The ``*_sql`` modules state the same results in plain DuckDB SQL; the tests compare the two.
"""
