"""The jobs, one module per family: each public function takes
``(spark, base_dir)`` or DataFrames and returns a DataFrame."""
