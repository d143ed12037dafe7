"""Predefined reports over a folder of feed tables; each takes (spark, tables_dir).

Each report reads only the tables it needs and returns a DataFrame. Reports that write tables use
``output_dir``, defaulting to a scratch folder that exists for the lifetime of the application.
"""
