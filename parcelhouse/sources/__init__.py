"""Raw input schemas and readers/writers for Parquet and header CSV."""
