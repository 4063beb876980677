"""DataFrame-to-DataFrame operators of the exposure jobs."""
