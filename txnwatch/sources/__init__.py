"""Sources and sinks: transfer tables, raw CSV deliveries and the guidance corpus."""
