"""Reading source tables, declared schemas, staged writes, CSV export and resumable yearly loads."""
