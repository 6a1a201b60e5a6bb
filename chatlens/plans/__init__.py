"""Jobs that write tables: loading, layout, ingest, snapshots and seeding."""
