"""I/O for source tables, input files, databases and the pipeline's internal stores."""
