"""Jobs composed from the operators: the pipeline context, batch jobs, merges, ready-made queries."""
