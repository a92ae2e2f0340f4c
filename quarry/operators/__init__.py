"""DataFrame operators: layouts, rollups, guards, graph components."""
