"""Readers and writers: declared schemas, Parquet tables, CSV part files and spreadsheet workbooks."""
