"""Batch jobs: each reads its input, applies operators, writes its outputs and returns its main table.

Modules ending in ``_sql`` contain plain DuckDB SQL reference queries for the corresponding job modules. The tests
compare each job's output against those queries.
"""
