"""Named jobs and reports.  Each report function takes ``(spark, root)``,
where ``root`` is the folder holding the project's Parquet tables, and
returns a DataFrame; the building blocks they call take DataFrames."""
