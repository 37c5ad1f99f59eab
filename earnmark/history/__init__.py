"""Change feed merges, incremental Gold refreshes and rep history."""
