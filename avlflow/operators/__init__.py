"""DataFrame-to-DataFrame operators.  I/O stays in ``avlflow.sources``."""
