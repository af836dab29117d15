"""Reading and writing the claims tables: typed scans, snapshots, workspaces."""
