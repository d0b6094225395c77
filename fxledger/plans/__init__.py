"""End-to-end jobs: ingest quotes, book positions, value portfolios, export tables."""
