"""The seismic warehouse: staging, marts, views, ingest, reports and checks."""
