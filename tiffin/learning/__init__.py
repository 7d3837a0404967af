"""Small, reproducible models, each trained only on data before a cut-off date or on the stored tables."""
