"""Jobs over stored tables: each takes (spark, data_dir, parameters) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``leads.parquet``, ``map_elements.parquet``, ...).
Jobs that also store results take an output folder and write new snapshots there.
"""
