"""DataFrame-to-DataFrame operators for click analytics."""
