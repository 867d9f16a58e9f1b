"""Retail sales star schema and report marts on Spark.

The package turns a flat table of pet-store sales into a star schema (five
dimensions and a sales fact) and the star into report tables, using the
DataFrame API only. Modules:

- ``schema``: the flat sales layout, text limits and dimension specs.
- ``functions``: column expressions (date parsing, keys, exact rounding).
- ``sources``: Parquet tables, delivered CSV exports, JDBC.
- ``operators``: reusable DataFrame operators (dedup, lookups, ranks, totals).
- ``plans``: the jobs and reports themselves.
- ``sinks``: writers and null filling.
- ``streaming``: continuous loads and aggregates over arriving exports.
"""
