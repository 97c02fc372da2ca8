"""Sources and sinks: raw extracts in, warehouse snapshots out."""
