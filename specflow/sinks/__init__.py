"""Sinks: catalog tables and views, JSON and delimited files, JDBC tables."""
