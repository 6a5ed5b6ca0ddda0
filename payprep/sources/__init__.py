"""Sources and sinks: landed tables, exported CSV files, staged copies."""
