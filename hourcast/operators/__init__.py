"""DataFrame-to-DataFrame operators; none reads storage or the clock."""
