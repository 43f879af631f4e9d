"""DataFrame operators: staging, timelines, slowly changing dimensions, merges, checks and temporal queries."""
