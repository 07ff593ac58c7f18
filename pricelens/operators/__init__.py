"""DataFrame-to-DataFrame building blocks of the price pipelines."""
