"""Statistical models. Spark runs all data scans; NumPy only solves systems of fixed size or one row per date."""
