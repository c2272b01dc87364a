"""Named jobs. Each public function takes ``(spark, tables_dir)``, reads the raw tables it
needs from ``tables_dir`` and returns a lazy DataFrame; nothing is collected."""
