"""Jobs and queries built from the operators: the warehouse pipeline, the sales
reports, data-quality checks, incremental loads and models."""
