"""Readers and writers: typed tables, workbook ingest, the line cache and JSON reports."""
