"""Row-level helpers: column expressions made of built-in functions, and the page reader."""
