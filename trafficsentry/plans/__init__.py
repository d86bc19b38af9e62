"""Jobs that read a data folder and return one result DataFrame each.

Every job takes (spark, folder): folder holds one Parquet table per name (see
trafficsentry.sources.tables). The jobs compose the operators lazily, so
Spark plans each one as a whole.
"""
