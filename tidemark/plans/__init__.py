"""Multi-table jobs: stored versioned tables, full builds, incremental refreshes and replays."""
