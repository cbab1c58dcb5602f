"""Raw source readers, warehouse sinks and external transfers."""
