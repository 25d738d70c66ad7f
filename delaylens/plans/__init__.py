"""Whole jobs over a folder of tables; each public function takes ``(spark, data_dir)``."""
