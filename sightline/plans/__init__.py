"""Jobs: each public function takes ``(spark, tables_dir)`` and returns the
DataFrame the job produces; writers that persist it are alongside."""
