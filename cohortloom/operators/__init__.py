"""DataFrame transformations, independent of input and output paths. File I/O is wired up in ``plans``."""
