"""DataFrame-to-DataFrame building blocks, usable on their own or through ``DataFrame.transform``."""
