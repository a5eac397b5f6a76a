"""Data sources: Parquet tables, folders of XML documents and the price service."""
