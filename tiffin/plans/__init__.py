"""Domain-independent distributed primitives: joins, prefix scans, admission control and matching."""
