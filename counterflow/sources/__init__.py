"""Sources: stored tables, landed district archives and progress deliveries."""
