"""Sources and sinks: tables, CSV files, landed drop files, warehouse tables."""
