"""End-to-end jobs that read a dataset, process it and write results to an output directory."""
