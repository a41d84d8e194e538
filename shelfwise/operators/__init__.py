"""DataFrame-to-DataFrame operators: cleaning, curation, history and reports."""
