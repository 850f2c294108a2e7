"""DataFrame-to-DataFrame building blocks of the desk's jobs."""
