"""DataFrame-to-DataFrame operators; none collects data or reads the clock."""
