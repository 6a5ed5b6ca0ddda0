"""DataFrame-to-DataFrame operators: cleaning, profiling, features, sampling, reports."""
