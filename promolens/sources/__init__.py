"""Raw export schemas, readers and table storage."""
