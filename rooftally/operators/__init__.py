"""DataFrame-to-DataFrame transformations that write no outputs."""
