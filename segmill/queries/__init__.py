"""Predefined queries that run each job against a folder of wallet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. It binds a job to the tables and
dates of one wallet extract (see ``extract``), and writes only to scratch storage.

Most queries have a matching ``*_SQL`` constant: an independent reference implementation in DuckDB SQL
over views named after the tables. The tests compare the two results.
"""
