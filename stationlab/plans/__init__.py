"""The named jobs. Each takes ``(spark, data_dir)``, reads the archive's tables from
``data_dir`` and returns a DataFrame; SQL stating their expected results sits in ``sql/``."""
