"""Sources and sinks: landed payload decoders, sample CSV files and site documents."""
