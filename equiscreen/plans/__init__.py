"""Whole jobs: each reads the raw tables from an input folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` first; parameters are keyword arguments
with the screen's defaults.  Jobs that publish files write them below
``out_dir`` (or the session's output root) and return the published table.
"""
