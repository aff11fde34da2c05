"""DataFrame-to-DataFrame building blocks of the cleaning, modelling and reporting jobs."""
