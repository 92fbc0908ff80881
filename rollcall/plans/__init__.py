"""Queries and end-to-end jobs over a folder of landed tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs and composes operators into one lazy plan.
"""
