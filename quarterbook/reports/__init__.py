"""Gold views. Each takes raw or silver rows and aggregates them before any window or join."""
