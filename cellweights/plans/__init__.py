"""Whole jobs over a folder of tables, each ``job(spark, data_dir) -> DataFrame``, and the
DuckDB SQL that states what they return (``*_sql`` modules)."""
