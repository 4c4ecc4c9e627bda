"""Predefined queries over a folder of the team's Parquet tables.

Each query takes `(spark, folder)` and returns a DataFrame. Queries write only to scratch folders;
for persistent output, use the jobs in `riskgrove.plans` and `riskgrove.streaming`, which take paths.
"""
