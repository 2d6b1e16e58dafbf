"""Schema definitions, input readers and table storage."""
