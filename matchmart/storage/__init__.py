"""Storage layer for match data: warehouse tables, CSV files and the cluster's shared scratch directory."""
