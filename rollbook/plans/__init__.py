"""Batch jobs and reports.

Each module defines functions over DataFrames and tables, followed by query entry points of the form
``query(spark, data_dir)`` that apply them to a dataset directory.
"""
