"""Batch pipelines, with one package per subject area.

Most modules contain DataFrame transformations. In each package, `jobs` runs them on a directory of tables and
`sql` provides equivalent DuckDB queries so that tests can compare two independent engines.
"""
