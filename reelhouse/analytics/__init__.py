"""Reports beyond the twelve dashboard tables, computed from the bronze layer."""
