"""DataFrame-to-DataFrame operators: pipelines, finds, mutations, merges, reports."""
