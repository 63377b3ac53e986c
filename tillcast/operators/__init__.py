"""DataFrame-to-DataFrame transformations that do not read or write named tables or paths."""
