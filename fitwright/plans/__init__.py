"""Batch jobs and reports.

Each query takes a SparkSession and a directory of tables and returns a DataFrame. Each module has
a companion ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
