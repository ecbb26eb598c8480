"""Column functions: API datetimes, text keys and rendering, type mapping and conversion, caller Python functions."""
