"""Reading and writing league tables: declared schemas, the lazy table bundle,
snapshot folders that appear only when complete, JSON exports and the
account store."""
