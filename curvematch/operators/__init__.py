"""DataFrame operators: validation, least-squares fit, band labelling, point checks, reports."""
