"""Readers for the drops (CSV text, XLSX workbooks) and the source database."""
