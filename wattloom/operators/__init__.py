"""DataFrame-to-DataFrame transformations. None depends on the current time or writes to a table."""
