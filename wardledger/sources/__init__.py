"""Read the hospital's tables from Parquet exports or its database, using declared schemas."""
