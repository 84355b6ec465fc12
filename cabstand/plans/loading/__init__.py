"""Jobs for data ingestion, table updates and export."""
